"""A grammar for detecting abusive clauses, composed of five weighted transducers over word classes.

The insult and threat transducers select the single trigger word that a clause is scored on. The target,
negation and reported-speech transducers then weight that trigger by its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

from lexitally.llm.transducers import Arc, Transducer

INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
OTHER = "other"
PICKED_INSULT = "picked insult"
PICKED_THREAT = "picked threat"
_PICKED_SYMBOLS = (PICKED_INSULT, PICKED_THREAT)

# English, German, French and Spanish words for each class. Additional insults are learned from labeled data.
LEXICON = {
    INSULT: "idiot idiots moron morons imbecile scumbag jerk dummkopf trottel crétin abruti idiota imbécil",
    VIOLENCE: "kill murder hurt stab shoot strangle töten umbringen erschlagen tuer étrangler matar mataré",
    INTENT: "will i'll we'll shall gonna going werde werden vais allons voy vamos",
    TARGET: "you you're your yourself him her them du dich dir ihr euch tu te toi vous tú eres usted",
    NEGATION: "not no never nobody isn't aren't don't won't wouldn't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote called claimed quoted shouted sagte schrieb nannte dit écrit dijo escribió llamó",
    QUOTE: '" “ ” „ « »',
}
WORD_CLASSES = {
    word: word_class for word_class, words in LEXICON.items() for word in words.split()
}

# Context window of each cue, in words.
TARGET_WINDOW = 4
INTENT_WINDOW = 3
NEGATION_WINDOW = 3

# Multipliers applied to a clause's weight when each condition holds.
NO_INTENT_WEIGHT = 0.3
UNTARGETED_INSULT_WEIGHT = 0.4
UNTARGETED_THREAT_WEIGHT = 0.05
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

# An insulting clause's weight is multiplied by its insult count, capped at this value.
MAX_INSULT_COUNT = 3


def _insult_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Yield insult arcs. The state is (whether an insult is the trigger, capped insult count)."""
    has_trigger, insult_count = state
    insult_count = min(insult_count + (symbol == INSULT), MAX_INSULT_COUNT)
    yield Arc(symbol, (has_trigger, insult_count))
    if symbol == INSULT and not has_trigger:
        yield Arc(PICKED_INSULT, (True, insult_count))


def _threat_arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
    """Yield threat arcs. The state is (whether a trigger is selected, words left in the intent window)."""
    has_trigger, intent_remaining = state
    if symbol == PICKED_INSULT:
        if not has_trigger:
            yield Arc(symbol, (True, 0))
        return
    yield Arc(
        symbol,
        (
            has_trigger,
            INTENT_WINDOW if symbol == INTENT else max(intent_remaining - 1, 0),
        ),
    )
    if symbol == VIOLENCE and not has_trigger:
        yield Arc(
            PICKED_THREAT, (True, 0), 1.0 if intent_remaining else NO_INTENT_WEIGHT
        )


def _target_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield target arcs. ``reach`` is the remaining window; if negative, a target is due within ``-reach`` words."""
    if symbol == TARGET:
        yield Arc(symbol, TARGET_WINDOW)
    elif reach < 0:
        if reach < -1:
            yield Arc(symbol, reach + 1)
    elif symbol in _PICKED_SYMBOLS and not reach:
        yield Arc(symbol, -TARGET_WINDOW)
        yield Arc(
            symbol,
            0,
            (
                UNTARGETED_INSULT_WEIGHT
                if symbol == PICKED_INSULT
                else UNTARGETED_THREAT_WEIGHT
            ),
        )
    else:
        yield Arc(symbol, max(reach - 1, 0))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    weight = NEGATION_WEIGHT if reach and symbol in _PICKED_SYMBOLS else 1.0
    yield Arc(
        symbol, NEGATION_WINDOW if symbol == NEGATION else max(reach - 1, 0), weight
    )


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Yield reported-speech arcs. The state is (whether a reporting verb was seen, whether a quote is open)."""
    is_reported, in_quote = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (is_reported or in_quote) and symbol in _PICKED_SYMBOLS
        else 1.0
    )
    yield Arc(
        symbol, (is_reported or symbol == REPORT, in_quote != (symbol == QUOTE)), weight
    )


GRAMMAR = reduce(
    Transducer.compose,
    [
        Transducer(
            (False, 0), _insult_arcs, final=lambda state: state[1] if state[0] else 1.0
        ),
        Transducer((False, 0), _threat_arcs, final=lambda state: float(state[0])),
        Transducer(0, _target_arcs, final=lambda reach: float(reach >= 0)),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _reported_speech_arcs),
    ],
)


def match_clause(
    words: Sequence[str], insult_weights: dict[str, float]
) -> tuple[float, str | None]:
    """Return a clause's weight from 0 to 1 and its label: ``insult``, ``threat`` or ``None``.

    A word in ``insult_weights`` can be read as an insult with that weight, in addition to its lexicon class.
    """
    readings, neutral_run_length = [], 0
    for word in words:
        reading = (WORD_CLASSES.get(word, OTHER), insult_weights.get(word, 0.0))
        neutral_run_length = neutral_run_length + 1 if reading == (OTHER, 0.0) else 0
        # Skip neutral words beyond the largest context window, since they cannot change any state.
        if neutral_run_length <= max(TARGET_WINDOW, INTENT_WINDOW, NEGATION_WINDOW):
            readings.append(reading)
    return _match_readings(tuple(readings))


@lru_cache(maxsize=10_000)
def _match_readings(
    readings: tuple[tuple[str, float], ...],
) -> tuple[float, str | None]:
    lattice = [
        [(symbol, 1.0), (INSULT, weight)] if weight else [(symbol, 1.0)]
        for symbol, weight in readings
    ]
    weight, output = GRAMMAR.best_path(lattice)
    return min(weight, 1.0), (
        ("threat" if PICKED_THREAT in output else "insult") if weight else None
    )
