"""Grammar for abusive clauses, composed from five small weighted transducers over word classes.

Each transducer reads and emits one symbol per word. It rewrites the symbols it has rules for and passes the rest
through unchanged. Weights are multiplied along a path.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Word classes, followed by the match kinds that the transducers emit."""

    OTHER = 0
    ABUSE = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATOR = auto()
    REPORTING = auto()
    SPEAKER = auto()
    FILLER = auto()
    INSULT = auto()
    AIMED_INSULT = auto()
    THREAT = auto()
    NEGATED = auto()
    REPORTED = auto()


# Built-in lexicon for each class, in English, German, French and Spanish. Training adds more abusive words.
WORDS = {
    Symbol.ABUSE: """asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons
        pathetic scum scumbag stupid worthless arschloch dummkopf trottel vollidiot abruti connard crétin imbécile
        salaud cabrón estúpido gilipollas idiota imbécil""",
    Symbol.VIOLENCE: """hurt kill murder punch shoot stab strangle erschießen töten umbringen verprügeln égorger frapper
        tuer apuñalar golpear matar""",
    Symbol.INTENT: "going gonna i'll we'll will werde werden allons vais vamos voy",
    Symbol.TARGET: "u you you're your yourself dich dir du euch te toi tu vous eres tú usted ustedes",
    Symbol.NEGATOR: "ain't aren't isn't never no not wasn't won't kein keine nicht nie niemals jamais pas jamás nunca",
    Symbol.REPORTING: """called claimed quoted said says shouted told wrote nannte sagte schrieb dit écrit traité dijo
        escribió llamó""",
    Symbol.SPEAKER: "i i've we we've ich wir j'ai je yo",
    Symbol.FILLER: """a absolute all an are complete is really so such to total utter very bist ein eine seid es êtes
        un une vraiment muy tan una""",
}

AIMED_WEIGHT = 2.5
THREAT_WEIGHT = 3.0
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.2

_ATTACKS = (Symbol.INSULT, Symbol.AIMED_INSULT, Symbol.THREAT)


class Arc(NamedTuple):
    state: int
    output: Symbol
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with initial state 0. `arcs[state][symbol]` is the transition for an input symbol."""

    arcs: list[list[Arc]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which reads this transducer's output. Only reachable state pairs are built."""
        state_pairs, arcs = [(0, 0)], []
        for self_state, other_state in state_pairs:
            arcs.append([])
            for first in self.arcs[self_state]:
                second = other.arcs[other_state][first.output]
                if (next_pair := (first.state, second.state)) not in state_pairs:
                    state_pairs.append(next_pair)
                arcs[-1].append(
                    Arc(
                        state_pairs.index(next_pair),
                        second.output,
                        first.weight * second.weight,
                    )
                )
        return Transducer(arcs)

    def matches(self, clause: list[int]) -> Iterator[tuple[int, Symbol, float]]:
        """Yield the position, kind and weight of each match in a clause of word classes."""
        state = 0
        for position, symbol in enumerate(clause):
            state, output, weight = self.arcs[state][symbol]
            if output >= Symbol.INSULT:
                yield position, output, weight


def _build_state_arcs(
    transitions: dict[Symbol, int],
    rewrites: dict[Symbol, Arc] | None = None,
    otherwise: int = 0,
) -> list[Arc]:
    """Build a state's outgoing arcs. Symbols not in `rewrites` pass through unchanged."""
    return [
        (rewrites or {}).get(symbol) or Arc(transitions.get(symbol, otherwise), symbol)
        for symbol in Symbol
    ]


def build_insult_transducer() -> Transducer:
    """Tag each abusive word as an insult."""
    return Transducer([_build_state_arcs({}, {Symbol.ABUSE: Arc(0, Symbol.INSULT)})])


def build_threat_transducer() -> Transducer:
    """Match an intent followed by a violent verb and a target in either order: "will hurt you", "werde dich töten".

    The target may also come first, as in "te voy a matar", and the speaker later, as in "dann werde ich dich töten".
    """
    idle, after_intent, needs_target, needs_verb, after_target = range(5)
    threat_arc = Arc(idle, Symbol.THREAT, THREAT_WEIGHT)

    def build_self_loops(state: int) -> dict[Symbol, int]:
        return dict.fromkeys(
            [Symbol.FILLER, Symbol.NEGATOR, Symbol.INTENT, Symbol.SPEAKER], state
        )

    return Transducer(
        [
            _build_state_arcs(
                {Symbol.INTENT: after_intent, Symbol.TARGET: after_target}
            ),
            _build_state_arcs(
                build_self_loops(after_intent)
                | {Symbol.VIOLENCE: needs_target, Symbol.TARGET: needs_verb}
            ),
            _build_state_arcs({}, {Symbol.TARGET: threat_arc}),
            _build_state_arcs(
                build_self_loops(needs_verb), {Symbol.VIOLENCE: threat_arc}
            ),
            _build_state_arcs({Symbol.INTENT: needs_verb, Symbol.TARGET: after_target}),
        ]
    )


def targets() -> Transducer:
    """Upweight insults that directly follow their target: "you are such an idiot"."""
    self_loops = dict.fromkeys([Symbol.TARGET, Symbol.FILLER, Symbol.NEGATOR], 1)
    rewrites = {Symbol.INSULT: Arc(1, Symbol.AIMED_INSULT, AIMED_WEIGHT)}
    return Transducer(
        [_build_state_arcs({Symbol.TARGET: 1}), _build_state_arcs(self_loops, rewrites)]
    )


def build_negation_transducer() -> Transducer:
    """Downweight an attack that follows a negator with no ordinary word in between: "not an idiot".

    The scope of a negated intent extends past the speaker and the target to the threat: "nie werde ich dich töten".
    """
    idle, in_negation, after_intent, negated_intent = range(4)
    negation_loops = dict.fromkeys(
        [Symbol.NEGATOR, Symbol.FILLER, Symbol.VIOLENCE], in_negation
    )
    negated_intent_loops = dict.fromkeys(
        [*negation_loops, Symbol.INTENT, Symbol.SPEAKER, Symbol.TARGET], negated_intent
    )
    negated_arc = Arc(in_negation, Symbol.NEGATED, NEGATED_WEIGHT)
    return Transducer(
        [
            _build_state_arcs(
                {Symbol.NEGATOR: in_negation, Symbol.INTENT: after_intent}
            ),
            _build_state_arcs(
                negation_loops | {Symbol.INTENT: negated_intent},
                dict.fromkeys(_ATTACKS, negated_arc),
            ),
            _build_state_arcs(
                {Symbol.NEGATOR: negated_intent, Symbol.INTENT: after_intent}
            ),
            _build_state_arcs(
                negated_intent_loops, {Symbol.THREAT: negated_arc._replace(state=idle)}
            ),
        ]
    )


def build_reported_speech_transducer() -> Transducer:
    """Downweight all attacks after a reporting verb in the clause as reported speech: "he called me an idiot".

    First-person reports keep their full weight: "I said you are an idiot".
    """
    _, in_reported_speech, after_speaker = range(3)
    rewrites = dict.fromkeys(
        _ATTACKS, Arc(in_reported_speech, Symbol.REPORTED, REPORTED_WEIGHT)
    )
    return Transducer(
        [
            _build_state_arcs(
                {Symbol.REPORTING: in_reported_speech, Symbol.SPEAKER: after_speaker}
            ),
            _build_state_arcs({}, rewrites, otherwise=in_reported_speech),
            _build_state_arcs(
                {Symbol.SPEAKER: after_speaker, Symbol.FILLER: after_speaker}
            ),
        ]
    )


def build_cascade() -> list[Transducer]:
    return [
        build_insult_transducer(),
        build_threat_transducer(),
        targets(),
        build_negation_transducer(),
        build_reported_speech_transducer(),
    ]


def clause_grammar() -> Transducer:
    return reduce(Transducer.then, build_cascade())
