"""URL classification using explicit allow/block rules, with a weighted vocabulary of suspicious terms as a fallback."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, struct, when

from stablemate.llm.frames import with_derived_columns
from stablemate.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

_TERMS_TYPE = pa.list_(pa.string())
_HITS_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict": _TERMS_TYPE,
        "soft": _TERMS_TYPE,
        "weight": pa.float64(),
    }
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any ``strict`` term, or at least ``min_soft`` distinct ``soft`` terms with a total
    weight of at least ``limit``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft: int = 2
    limit: float = 1.0


# Terms typical of pornography, gambling, pharmacy spam, piracy and ad farms. Soft terms are benign on their own.
DEFAULT_VOCABULARY = Vocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirls",
        "viagra",
        "cialis",
        "warez",
        "keygen",
        "online-casino",
    ),
    soft={
        **dict.fromkeys(("adult", "sex", "nude", "escort", "escorts", "erotic"), 0.75),
        **dict.fromkeys(
            ("casino", "poker", "slots", "jackpot", "bet", "bets", "betting"), 0.75
        ),
        **dict.fromkeys(
            ("pills", "payday", "replica", "torrent", "spam", "backlinks"), 0.75
        ),
        **dict.fromkeys(
            (
                "ads",
                "track",
                "tracker",
                "click",
                "affiliate",
                "bonus",
                "loans",
                "pharmacy",
                "webcam",
            ),
            0.5,
        ),
        **dict.fromkeys(("free", "cheap", "buy", "win", "hot", "farm"), 0.25),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` (allow or block) for each ``url``.

    The longest matching rule takes precedence, with ties broken by longer host, then block over allow. If no rule
    matches, the vocabulary determines the verdict. Terms are found in a single Aho-Corasick pass over the
    percent-decoded, lowercased URL. A match must not be adjacent to a letter, so ``sex`` does not match in ``essex``
    but ``bet`` matches in ``bet365``. ``strict_terms``, ``soft_terms`` and ``soft_weight`` report the distinct
    matches for every URL.

    Null and empty URLs are allowed. A URL without ``://`` has an empty host and path but is still searched for terms.
    Runtime is linear in URL length. Rows are processed independently without a shuffle, so duplicates and empty input
    need no special handling.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"Every rule needs a host and a verdict of {ALLOW} or {BLOCK}")

    @arrow_udf(
        "rule string, verdict string, strict array<string>, soft array<string>, weight double"
    )
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _RuleIndex(rules)
        matcher = _UrlMatcher(vocabulary)
        for batch in batches:
            urls = zip(*(field.to_pylist() for field in batch.flatten()), strict=True)
            yield pa.array(
                [
                    index.longest_fit(host, path) | matcher.hits(url)
                    for url, host, path in urls
                ],
                _HITS_TYPE,
            )

    def build_output_columns(hits: Column) -> dict[str, Column]:
        meets_soft_threshold = (size(hits["soft"]) >= vocabulary.min_soft) & (
            hits["weight"] >= vocabulary.limit
        )
        term_verdict = when(
            (size(hits["strict"]) > 0) | meets_soft_threshold, BLOCK
        ).otherwise(ALLOW)
        return {
            "rule": hits["rule"],
            "verdict": coalesce(hits["verdict"], term_verdict),
            "strict_terms": hits["strict"],
            "soft_terms": hits["soft"],
            "soft_weight": hits["weight"],
        }

    parsed_pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return with_derived_columns(
        parsed_pages, find_hits(struct("url", "host", "path")), build_output_columns
    )


class _RuleIndex:
    """Rules indexed by host, so matching takes one lookup per parent domain regardless of the number of rules."""

    def __init__(self, rules: Sequence[Rule]):
        # Store hosts as bytes because bytes.lower() only affects A-Z.
        self._by_host: dict[bytes, list[Rule]] = {}
        for rule in rules:
            self._by_host.setdefault(rule.host.encode().lower(), []).append(rule)
        self._most_labels = max(
            (host.count(b".") + 1 for host in self._by_host), default=0
        )

    def longest_fit(self, host: str, path: str) -> dict:
        labels = host.encode().rsplit(b".", self._most_labels)
        domains = (b".".join(labels[start:]) for start in range(len(labels)))
        matches = [
            rule
            for domain in domains
            for rule in self._by_host.get(domain, ())
            if path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return {"rule": best.host + best.path, "verdict": best.verdict} if best else {}


class _UrlMatcher:
    def __init__(self, vocabulary: Vocabulary):
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in (*self._strict, *self._soft):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def hits(self, url: str | None) -> dict:
        text = f" {unquote(url or '').lower()} "
        matches = (
            self._automaton.iter(text, 1, len(text) - 1) if len(self._automaton) else ()
        )
        terms = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(terms & self._soft.keys())
        return {
            "strict": sorted(terms & self._strict),
            "soft": soft_terms,
            "weight": sum(map(self._soft.get, soft_terms)),
        }
