"""Secret scanning with regex rules and with formats inferred from labelled credentials.

The rules match secrets with a recognizable pattern. A probabilistic automaton is also inferred for each format among
known credentials, and detects secrets of that format that no rule matches, such as a key without its `token =`.
Candidates are scored by the log-likelihood ratio of the format against random characters or the corpus background.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from gapsmith.llm.automata import Automaton, infer_automaton
from gapsmith.llm.batches import slice_batches, to_utf8_buffers
from gapsmith.llm.sampling import balanced_sample, content_sample_key
from gapsmith.llm.texts import sanitized_text

INFERRED_KIND = "inferred"
"""The `kind` of secrets detected by an inferred format rather than a rule."""


@dataclass(frozen=True)
class SecretRule:
    """A regex rule whose single capture group is the secret, if it has at least `min_length` characters.

    `pattern` must be valid in both Python and RE2.
    """

    kind: str
    pattern: str
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretRule("hex", r"([0-9a-f]{32,})", 32),
)

_SEPARATOR = re.compile(r"[/.]")
_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_.=-"
_BYTE_TO_SYMBOL = np.array(
    [_KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.int16
)
_N_SYMBOLS = len(_KEY_CHARACTERS) + 1
_PAIR_PRIOR = 20
"""Pseudocount for every character bigram, so that the background model does not fit the secrets in a small corpus."""
_SHORTER, _LONGER = 0.1, 0.25
"""Relative standard deviations of the penalty for lengths below and above the observed range."""
_RE2_MAX_REPEAT = 1000
_SCORE_CACHE_SIZE = 2**15
_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_SPAN, _MATCH = (
    dict.fromkeys(names, pa.int64())
    for names in (("start", "end"), ("match_start", "match_end"))
)
_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_SPAN, "score": pa.float64(), **_MATCH})
)


@dataclass(frozen=True)
class BackgroundModel:
    """A Markov chain over key characters. Symbol 0 represents all other characters."""

    log_chances: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> BackgroundModel:
        """Estimate transition probabilities from character bigram counts over the entire `text` column."""

        def count_bigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_N_SYMBOLS**2, np.int64)
            for batch in slice_batches(batches):
                symbols = _BYTE_TO_SYMBOL[to_utf8_buffers(batch["text"])[0]]
                counts += np.bincount(
                    symbols[:-1] * _N_SYMBOLS + symbols[1:], minlength=len(counts)
                )
            yield pa.record_batch(
                {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        padded = docs.select(concat(lit(" "), sanitized_text(), lit(" ")).alias("text"))
        bigrams = padded.mapInArrow(count_bigrams, "pair bigint, n bigint").filter(
            "pair > 0"
        )
        counts = np.full((_N_SYMBOLS, _N_SYMBOLS), _PAIR_PRIOR)
        for bigram, n in bigrams.groupBy("pair").sum("n").collect():
            counts.flat[bigram] += n
        return cls(np.log(counts / counts.sum(axis=1, keepdims=True)))

    def log_likelihood(self, candidate: str) -> float:
        symbols = _BYTE_TO_SYMBOL[np.frombuffer(f" {candidate} ".encode(), np.uint8)]
        return float(self.log_chances[symbols[:-1], symbols[1:]].sum())


@dataclass(frozen=True)
class SecretFormat:
    """The inferred grammar of credentials that share a kind and a set of character classes."""

    kind: str
    automaton: Automaton
    shortest: int
    longest: int

    def score(
        self, candidate: str, ordinary: BackgroundModel, floor: float = -math.inf
    ) -> float:
        """Return the log-likelihood ratio of `candidate` under this format against the likelier of two baselines.

        The baselines are random characters and the background model `ordinary`. If the upper bound obtained
        from the widest alphabet is already below `floor`, that bound is returned early.
        """
        format_ll = self.automaton.log_likelihood(candidate) - self._length_cost(
            len(candidate)
        )
        if (
            upper_bound := format_ll
            - _random_log_likelihood(len(candidate), len(_KEY_CHARACTERS))
        ) < floor:
            return upper_bound
        random_ll = _random_log_likelihood(
            len(candidate), len(_infer_alphabet(candidate))
        )
        return format_ll - max(random_ll, ordinary.log_likelihood(candidate))

    def hopeful_lengths(self, min_score: float) -> range:
        """Return the range of feasible lengths, outside which no candidate can reach `min_score`."""
        feasible_lengths, prev_bound = [], -math.inf
        for length, best_ll in enumerate(
            self.automaton.best_log_likelihoods(_KEY_CHARACTERS), 1
        ):
            upper_bound = -self._length_cost(length) - _random_log_likelihood(
                length, len(_KEY_CHARACTERS)
            )
            if best_ll + upper_bound >= min_score:
                feasible_lengths.append(length)
            # The bound is concave, so it never increases again once it starts to decrease.
            if upper_bound < min(prev_bound, min_score):
                break
            prev_bound = upper_bound
        return (
            range(feasible_lengths[0], feasible_lengths[-1] + 1)
            if feasible_lengths
            else range(0)
        )

    def _length_cost(self, length: int) -> float:
        return (
            max(
                0,
                (1 - length / self.shortest) / _SHORTER,
                (length / self.longest - 1) / _LONGER,
            )
            ** 2
            / 2
        )


class _FormatScorer(NamedTuple):
    """A format's scoring function, its feasible lengths, and the characters seen in its training examples."""

    score: Callable[[str], float]
    lengths: range
    characters: frozenset[str]


def label_credentials(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Extract the secrets that `rules` match in the `text` column, as `kind, secret` rows for `fit_formats`."""

    def extract_secrets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for rule in rules:
                secrets = pa.array(
                    {match[1] for _, match in _find_rule_matches(batch["text"], rule)},
                    pa.string(),
                )
                yield pa.record_batch(
                    {"kind": pa.repeat(rule.kind, len(secrets)), "secret": secrets}
                )

    return docs.select(sanitized_text()).mapInArrow(
        extract_secrets, "kind string, secret string"
    )


def fit_formats(
    credentials: DataFrame, max_examples: int = 3000, max_length: int = 512
) -> tuple[SecretFormat, ...]:
    """Infer secret formats from a sample of the distinct `kind, secret` rows.

    The sample has at most `max_examples` rows, is roughly balanced by kind, and excludes secrets longer than
    `max_length`. Each format requires at least three examples. Rows containing a null are dropped.
    """
    valid = credentials.filter(
        col("kind").isNotNull() & F.length("secret").between(1, max_length)
    )
    # Compute the rows twice instead of materializing them, so that no list of secrets is left in shared storage.
    sample = balanced_sample(
        valid.select("kind", "secret", content_sample_key("secret")),
        "kind",
        max_examples,
    )
    examples = defaultdict(list)
    for row in sample.to_pylist():
        examples[row["kind"], _infer_alphabet(row["secret"])].append(row["secret"])
    return tuple(
        SecretFormat(
            kind,
            infer_automaton(secrets),
            min(map(len, secrets)),
            max(map(len, secrets)),
        )
        for (kind, _), secrets in examples.items()
        if len(secrets) >= 3
    )


def scan_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat],
    rules: Sequence[SecretRule] = RULES,
    min_score: float = 9.0,
) -> DataFrame:
    """Scan each `doc_id, text` row and return its id and `secrets`, sorted by start and then by the order of `rules`.

    Each secret has a `kind`, and `start` and `end` offsets in code points (end exclusive). Each rule yields its
    leftmost non-overlapping matches, excluding those that are too short. Every run of key characters is a candidate,
    as is each substring of it delimited by slashes or dots, unless rule matches fully cover it. A candidate is
    reported with kind `inferred` if a format gives it a `score` of at least `min_score` against a background model
    fitted on all `docs`. Unusual lengths are penalized. Where inferred secrets overlap, the longest is reported.

    `match_start` and `match_end` span the full rule match, which for an assignment begins with the variable name.
    For an inferred secret they equal `start` and `end`.

    Null or empty texts have no secrets, and long texts are not truncated. Rows are scanned independently, so null
    ids and duplicate rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    feasible_formats = [
        (fmt, lengths) for fmt in formats if (lengths := fmt.hopeful_lengths(min_score))
    ]
    background = BackgroundModel.fit(docs) if feasible_formats else None

    def build_scorer(fmt: SecretFormat, lengths: range) -> _FormatScorer:
        score = lru_cache(_SCORE_CACHE_SIZE)(
            partial(fmt.score, ordinary=background, floor=min_score)
        )
        return _FormatScorer(score, lengths, frozenset(fmt.automaton.overall))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = [build_scorer(fmt, lengths) for fmt, lengths in feasible_formats]
        for batch in slice_batches(batches):
            findings = [[] for _ in range(len(batch))]
            for rule in rules:
                for row, match in _find_rule_matches(batch["text"], rule):
                    findings[row].append(
                        (rule.kind, *match.span(1), None, *match.span())
                    )
            runs = (
                _find_rule_matches(batch["text"], _build_candidate_rule(scorers))
                if scorers
                else ()
            )
            for row, row_runs in groupby(runs, key=lambda run: run[0]):
                findings[row] += _find_inferred_secrets(
                    (match for _, match in row_runs), findings[row], scorers, min_score
                )
            sorted_findings = [
                sorted(secrets, key=lambda secret: secret[1]) for secrets in findings
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "secrets": pa.array(sorted_findings, _SECRETS_TYPE),
                }
            )

    fields = "kind:string,start:bigint,end:bigint,score:double,match_start:bigint,match_end:bigint"
    secrets_ddl = f"secrets array<struct<{fields}>>"
    return docs.select("doc_id", sanitized_text()).mapInArrow(
        scan_batches, f"{docs.select('doc_id').schema.toDDL()}, {secrets_ddl}"
    )


def _build_candidate_rule(scorers: Sequence[_FormatScorer]) -> SecretRule:
    """Build a rule that matches runs of key characters long enough to contain a secret for any of `scorers`."""
    min_length = min(scorer.lengths.start for scorer in scorers)
    # Subtract the first character, the last character and up to two padding characters.
    min_repeat = min(max(min_length - 4, 0), _RE2_MAX_REPEAT)
    return SecretRule(
        INFERRED_KIND,
        rf"([A-Za-z0-9][A-Za-z0-9+/_.-]{{{min_repeat},}}[A-Za-z0-9+/_-]={{0,2}})",
        min_length,
    )


def _find_inferred_secrets(
    runs: Iterable[re.Match],
    rule_findings: Sequence[tuple],
    scorers: Sequence[_FormatScorer],
    min_score: float,
) -> list[tuple]:
    """Return the secrets that formats detect in the `runs` of one text, skipping spans covered by `rule_findings`."""
    covered = bytearray(max((end for _, _, end, *_ in rule_findings), default=0))
    for _, start, end, *_ in rule_findings:
        covered[start:end] = b"\1" * (end - start)

    scored_spans = []
    for run in runs:
        separator_offsets = [
            separator.start()
            for separator in _SEPARATOR.finditer(run.string, *run.span(1))
        ]
        for scorer in scorers:
            for start, end in _candidate_spans(run, separator_offsets, scorer):
                has_uncovered = covered.count(1, start, end) < end - start
                if (
                    has_uncovered
                    and (score := scorer.score(run.string[start:end])) >= min_score
                ):
                    scored_spans.append((start, end, score))

    secrets, used_offsets = [], set()
    for start, end, score in sorted(
        scored_spans, key=lambda span: (span[0] - span[1], -span[2])
    ):
        if used_offsets.isdisjoint(range(start, end)):
            used_offsets.update(range(start, end))
            secrets.append((INFERRED_KIND, start, end, score, start, end))
    return secrets


def _candidate_spans(
    run: re.Match, separator_offsets: Sequence[int], scorer: _FormatScorer
) -> Iterator[tuple[int, int]]:
    """Yield the spans of feasible length among the whole run and its separator-delimited substrings.

    A substring may only contain separators that occur in the format.
    """
    lengths = scorer.lengths
    if len(run[1]) in lengths:
        yield run.span(1)
    if not separator_offsets:
        return
    ends = [*separator_offsets, run.end(1)]
    for i, start in enumerate(
        [run.start(1), *(offset + 1 for offset in separator_offsets)]
    ):
        for end in ends[i : bisect_left(ends, start + lengths.stop)]:
            if end - start in lengths and (start, end) != run.span(1):
                yield start, end
            if run.string[end : end + 1] not in scorer.characters:
                break


def _find_rule_matches(
    texts: pa.Array, rule: SecretRule
) -> Iterator[tuple[int, re.Match]]:
    """Yield `(row index, match)` pairs. RE2 prefilters to the few matching texts, and Python locates the matches."""
    pattern = re.compile(rule.pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, rule.pattern).to_numpy(False)
    ).tolist():
        for match in pattern.finditer(texts[row].as_py()):
            if len(match[1]) >= rule.min_length:
                yield row, match


def _random_log_likelihood(length: int, alphabet_size: int) -> float:
    """Return the log-likelihood of a uniformly random string, including a prior on its length."""
    return -length * math.log(alphabet_size) - math.log(length) - 1


def _infer_alphabet(secret: str) -> frozenset[str]:
    """Return the characters of `secret` together with every character class that it uses."""
    chars = frozenset(secret)
    return chars.union(
        *(
            char_class
            for char_class in _CHARACTER_CLASSES
            if not chars.isdisjoint(char_class)
        )
    )
