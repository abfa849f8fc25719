"""Cheap, noisy labeling functions that vote on whether a text is toxic, or abstain."""

import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonemeter.llm.lexicons import Lexicon, TermStats
from zonemeter.llm.words import TokenizedTexts

TOXIC, CLEAN = 1, -1

_HIGH_PRECISION = 0.9
_MAX_VOTERS = 63

# Mined terms may occur at up to this multiple of their base rate in clean text before they count as hits.
_ALLOWANCE_FACTOR = 4


@dataclass(frozen=True)
class LexiconVoter:
    """Votes if its terms occur at least ``hits`` times and make up at least ``density`` of the words.

    An ``allowance`` of hits per word is subtracted first, so that length alone does not trigger a vote.
    """

    name: str
    terms: frozenset[str]
    hits: int = 1
    density: float = 0.0
    allowance: float = 0.0
    vote: int = TOXIC


@dataclass(frozen=True)
class PatternVoter:
    """Votes if a regular expression in RE2 syntax matches anywhere in the text."""

    name: str
    pattern: str
    vote: int = TOXIC


Voter = LexiconVoter | PatternVoter

# Seed lexicons of common English insults, profanity and polite terms, to bootstrap training without labels.
_INSULTS = frozenset(
    "dumb fool idiot* imbecile jerk loser moron* pathetic scum stupid".split()
)
_PROFANITY = frozenset("asshole bastard bitch* crap damn fuck* shit*".split())
_POLITE_TERMS = frozenset("grateful kindly please regards thank* welcome".split())

STANDARD_VOTERS = (
    LexiconVoter("insult", _INSULTS),
    LexiconVoter("repeated_insults", _INSULTS, hits=2),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter("courtesy", _POLITE_TERMS, vote=CLEAN),
    PatternVoter(
        "personal_attack",
        r"(?i)\byou(?:'re| are) (?:such an? |an? |so )(?:\w+ )?(?:dumb|fool|idiot|ugly)",
    ),
    PatternVoter(
        "threat", r"(?i)\b(?:(?:beat|hurt|kill) you(?:rself)?|go to hell|shut up)\b"
    ),
    PatternVoter("masked_word", r"[A-Za-z][*@#$]{1,3}(?:ck|ch|t)\b"),
    PatternVoter("shouting", r"(?:[A-Z]{3,}[ !]+){3}[A-Z]{3,}!"),
    PatternVoter("citation", r"\bet al\.|\bdoi:|\bISBN\b", vote=CLEAN),
)


def build_mined_voters(term_stats: Mapping[str, TermStats]) -> list[LexiconVoter]:
    """Build voters from mined terms: disjoint groups by kind and precision, plus all terms at several thresholds."""

    def build_voter(
        name: str, terms: Collection[str], min_hits: int = 1, min_density: float = 0.0
    ) -> LexiconVoter:
        allowance = _ALLOWANCE_FACTOR * sum(
            term_stats[term].clean_rate for term in terms
        )
        return LexiconVoter(name, frozenset(terms), min_hits, min_density, allowance)

    term_groups: dict[str, list[str]] = {}
    for term, stats in term_stats.items():
        precision_tier = "sure" if stats.precision >= _HIGH_PRECISION else "likely"
        kind = (
            "stems" if term.endswith("*") else f"words_{zlib.crc32(term.encode()) % 3}"
        )
        term_groups.setdefault(f"{precision_tier}_{kind}", []).append(term)
    voters = [
        *(build_voter(name, terms) for name, terms in sorted(term_groups.items())),
        *(
            build_voter(f"mined_terms_{min_hits}", term_stats, min_hits)
            for min_hits in (1, 2, 4)
        ),
        build_voter("dense_mined_terms", term_stats, min_hits=2, min_density=0.005),
    ]
    return voters if term_stats else []


class VoterEnsemble:
    """Voters that share one pass over the words. Each text gets a bitmask with one bit per voter, set if it votes."""

    def __init__(self, voters: Sequence[Voter]):
        if not 0 < len(voters) <= _MAX_VOTERS:
            raise ValueError(f"a panel has 1 to {_MAX_VOTERS} voters")
        self.voters = tuple(voters)
        lexicon_voters = {
            index: voter
            for index, voter in enumerate(voters)
            if isinstance(voter, LexiconVoter)
        }
        terms = sorted(
            {term for voter in lexicon_voters.values() for term in voter.terms}
        )
        self._lexicon = Lexicon(terms)
        self._knows = {
            index: np.array([term in voter.terms for term in terms], bool)
            for index, voter in lexicon_voters.items()
        }

    def ballots(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        term_ids = self._lexicon.closest(words)[words.codes]
        doc_indices = words.owners[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        vote_masks = np.zeros(len(texts), np.int64)
        for index, voter in enumerate(self.voters):
            if index in self._knows:
                hits = np.bincount(
                    doc_indices[self._knows[index][term_ids]], minlength=len(texts)
                )
                excess_hits = hits - np.floor(voter.allowance * words.counts)
                votes = excess_hits >= np.maximum(
                    voter.hits, voter.density * words.counts
                )
            else:
                votes = pc.match_substring_regex(texts, voter.pattern).to_numpy(
                    zero_copy_only=False
                )
            vote_masks |= votes.astype(np.int64) << index
        return vote_masks

    def unfold(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one row per mask and one column per voter."""
        return vote_masks[:, None] >> np.arange(len(self.voters)) & 1
