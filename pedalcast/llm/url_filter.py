"""Classify pages by URL using explicit allow/block rules, falling back to a weighted blocklist of terms."""

import math
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pedalcast.llm.batches import each_value
from pedalcast.llm.frames import BROADCAST_BYTES, carried, restore_columns
from pedalcast.operators.joins import skewed_lookup_join

BLOCK_WEIGHT_THRESHOLD = 1.0
BOUNDARY_RULES = ("word", "anywhere")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "term_weight": pa.float64()}
)
# Field order defines precedence: when several rules match a URL, the greatest struct is selected.
RULE_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "rule": pa.string(),
        "verdict": pa.string(),
        "path": pa.string(),
    }
)


class Rule(NamedTuple):
    """A `verdict`, allow or block, for a lower-case `host` and its subdomains wherever the path starts with `path`."""

    verdict: str
    host: str
    path: str


class Term(NamedTuple):
    """A term that adds `weight` once if any of its `forms` is in a URL, with no adjacent letter unless `anywhere`."""

    forms: Sequence[str]
    weight: float
    anywhere: bool = False


def parse_vocabulary(text: str) -> list[Term]:
    """Read lines of a weight, a boundary rule (`word` or `anywhere`) and the forms of a term. `#` starts a comment."""
    terms = []
    for fields in filter(
        None, (line.partition("#")[0].split() for line in text.splitlines())
    ):
        if len(fields) < 3 or fields[1] not in BOUNDARY_RULES:
            raise ValueError(
                f"{' '.join(fields)!r} is not a weight, a boundary rule and a term"
            )
        terms.append(Term(tuple(fields[2:]), float(fields[0]), fields[1] == "anywhere"))
    return terms


VOCABULARY = parse_vocabulary(
    resources.files(__package__).joinpath("url_terms.txt").read_text(encoding="utf-8")
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Sequence[Term] = VOCABULARY,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the `rule` that fits it, and the `verdict`, allow or block.

    Of several rules the longest wins, then that with the longer host, then block. Without a rule, a page is
    blocked if the `term_weight` of the distinct terms in its decoded, lower-cased address reaches 1. A strict
    term weighs that much alone, and it takes several soft ones; `strict_hits` and `soft_hits` count both kinds.
    A form that several terms list counts as the last of them.

    An address that is null or lacks `://` has an empty host and path. Each row is judged on its own, repeated ones
    too, and without a shuffle if the rules fit a broadcast. Other columns are kept, unless named like a result.
    """
    terms = [
        ([form.lower() for form in forms if form], weight, anywhere)
        for forms, weight, anywhere in vocabulary
    ]

    @F.arrow_udf(from_arrow_type(TERM_HITS_TYPE))
    def count_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term_idx, (forms, _, anywhere) in enumerate(terms):
            for form in forms:
                automaton.add_word(form, (term_idx, len(form), anywhere))
        automaton.make_automaton()

        def score_url(url: str) -> tuple[int, int, float]:
            weights = (
                [
                    terms[term_idx][1]
                    for term_idx in _find_matching_terms(url, automaton)
                ]
                if len(automaton)
                else []
            )
            strict_hits = sum(weight >= BLOCK_WEIGHT_THRESHOLD for weight in weights)
            return strict_hits, len(weights) - strict_hits, math.fsum(weights)

        for urls in batches:
            yield pa.array(list(map(score_url, each_value(urls))), TERM_HITS_TYPE)

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages.select(
        carried(), host.alias("host"), path.alias("path"), count_hits(url).alias("hits")
    )
    term_verdict = F.when(
        F.col("hits.term_weight") >= BLOCK_WEIGHT_THRESHOLD, "block"
    ).otherwise("allow")
    return restore_columns(
        _with_matching_rule(parsed_df, rules),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        verdict=F.coalesce("ruling.verdict", term_verdict),
        **{name: F.col("hits")[name] for name in TERM_HITS_TYPE.names},
    )


def _find_matching_terms(url: str, automaton: ahocorasick.Automaton) -> set[int]:
    padded = f" {unquote(url).lower()} "
    return {
        term_idx
        for end, (term_idx, length, anywhere) in automaton.iter(padded)
        if anywhere or not (padded[end - length].isalpha() or padded[end + 1].isalpha())
    }


def _with_matching_rule(parsed_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the best matching rule as `ruling`, using one domain-suffix join per distinct label count in rule hosts."""
    rules_by_label_count = {}
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(
                f"the verdict for {host}{path} must be allow or block, not {verdict!r}"
            )
        rule_struct = len(host) + len(path), len(host), host + path, verdict, path
        rules_by_label_count.setdefault(host.count(".") + 1, {}).setdefault(
            host, []
        ).append(rule_struct)

    result_df = parsed_df.withColumn(
        "ruling", F.lit(None).cast(from_arrow_type(RULE_MATCH_TYPE))
    )
    for label_count, rules_by_host in rules_by_label_count.items():
        rules_table = pa.table(
            {
                "domain": list(rules_by_host),
                "rulings": pa.array(rules_by_host.values(), pa.list_(RULE_MATCH_TYPE)),
            }
        )
        keyed_df = result_df.withColumn(
            "domain", F.nullif(F.substring_index("host", ".", -label_count), F.lit(""))
        )
        joined_df = skewed_lookup_join(
            keyed_df,
            parsed_df.sparkSession.createDataFrame(rules_table),
            ["domain"],
            "left",
            BROADCAST_BYTES,
        )
        matching_rules = F.filter(
            "rulings", lambda rule: F.col("path").startswith(rule["path"])
        )
        result_df = joined_df.withColumn(
            "ruling", F.greatest("ruling", F.array_max(matching_rules))
        ).drop("domain", "rulings")
    return result_df
