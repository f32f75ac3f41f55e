"""Parsing and expansion of comma-separated input paths: files, directories and globs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import SparkSession

from lexitally.sources.filesystem import Listing, Location

Paths = str | Sequence[str]

_HIDDEN_PREFIXES = ("_", ".")
_GLOB_PART = re.compile(r"\\.|\[.+?\]|\{.*?\}|.", re.DOTALL)
_WILDCARDS = {"*": ".*", "?": "."}


def split_paths(paths: Paths) -> list[str]:
    """Split a comma-separated path string, preserving commas inside ``{a,b}``. Sequence entries are not split."""
    if not isinstance(paths, str):
        return list(paths)
    entries = re.findall(r"(?:\\.|\{.*?\}|[^,])+", paths)
    if not entries:
        raise ValueError("no input path given")
    return entries


def expand_paths(spark: SparkSession, paths: Paths) -> Listing:
    """Resolve ``paths`` to files and directories, raising ``FileNotFoundError`` if an entry has no matches.

    Globs are expanded level by level, so only directories that can lead to a match are listed. Wildcards never
    match hidden names. ``folder/*`` may have no matches as long as the directory exists.
    """
    listings = []
    for path in split_paths(paths):
        matches = [
            match
            for glob in _expand_braces(path)
            if (match := _expand_glob(spark, glob))
        ]
        if not matches:
            raise FileNotFoundError(f"input path matches nothing: {path}")
        listings += matches
    return _merge_listings(listings)


def list_direct_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the non-hidden files directly in ``folder``, or just ``[folder]`` if Spark would read the same files."""
    listing = Location(spark, folder).listing()
    spark_reads_hidden = any(
        _basename(path).startswith("_") and "=" in _basename(path)
        for path in listing.files
    )
    return (
        list(filter(_is_visible, listing.files))
        if listing.folders or spark_reads_hidden
        else [folder]
    )


def _expand_braces(path: str) -> list[str]:
    alternatives = []
    for part in _GLOB_PART.findall(path):
        if part[0] == "{" and "{" in part[1:]:
            raise ValueError(f"nested braces are not supported in a glob: {part}")
        alternatives.append(
            part[1:-1].split(",") if part[0] == "{" and len(part) > 1 else [part]
        )
    return ["".join(parts) for parts in product(*alternatives)]


def _expand_glob(spark: SparkSession, glob: str) -> Listing | None:
    parts = _GLOB_PART.findall(glob.rstrip("/") or glob)
    if not any(part[0] in "*?[" for part in parts):
        path = Location(spark, "".join(part[-1] for part in parts) or ".")
        if not path.exists():
            return None
        return Listing([str(path)], []) if path.is_file() else Listing([], [str(path)])

    basename_start = max(
        (i + 1 for i, part in enumerate(parts) if part == "/"), default=0
    )
    parents = _expand_glob(spark, "".join(parts[:basename_start]))
    if not parents or not parents.folders:
        return None
    matcher = re.compile(
        "".join(map(_glob_part_to_regex, parts[basename_start:])), re.DOTALL
    ).fullmatch
    entries = _merge_listings(
        Location(spark, folder).listing() for folder in parents.folders
    )
    matches = Listing(
        *(
            [path for path in filter(_is_visible, paths) if matcher(_basename(path))]
            for paths in entries
        )
    )
    return matches if any(matches) or parts[basename_start:] == ["*"] else None


def _merge_listings(listings: Iterable[Listing]) -> Listing:
    files, folders = zip(*listings, ((), ()), strict=True)
    return Listing(sorted(set().union(*files)), sorted(set().union(*folders)))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _is_visible(path: str) -> bool:
    return not _basename(path).startswith(_HIDDEN_PREFIXES)


def _glob_part_to_regex(part: str) -> str:
    if len(part) > 1 and part[0] == "[":
        return re.sub(r"^\[!", "[^", part)
    return _WILDCARDS.get(part, re.escape(part[-1]))
