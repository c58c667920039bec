"""Allowing and blocking URLs by host and path, against rule lists too long to hold in each worker's memory.

Pages are never shuffled. A task first looks up the parent domains of its hosts, which tells it the lengths of the paths
that have rules there, and then looks up just those beginnings of its paths.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.digest_array import DigestArray, build_digest_array

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class UrlRules:
    """Rules that are ready to be used by any number of filters in this application."""

    path_lengths: DigestArray
    verdicts: DigestArray
    longest_host: int

    def best_fits(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """For each host and path, the longest ``rule`` that fits and its ``verdict``, or nulls."""
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        domains = {host: list(self._domains(host)) for host in set(hosts)}
        lengths = self.path_lengths.get(
            list({domain for of_host in domains.values() for domain in of_host})
        )
        candidates = [
            [
                domain + path[:length]
                for domain in domains[host]
                for length in lengths.get(domain, ())
            ]
            for host, path in zip(hosts, paths, strict=True)
        ]
        verdicts = self.verdicts.get(
            list({rule for of_url in candidates for rule in of_url})
        )
        best = [
            max((rule for rule in of_url if rule in verdicts), key=len, default=None)
            for of_url in candidates
        ]
        columns = [
            pa.array(best, pa.binary()),
            pa.array([verdicts.get(rule) for rule in best], pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["rule", "verdict"])

    def _domains(self, host: bytes) -> Iterator[bytes]:
        """The host and its parent domains, longest first, as far as they are short enough to have a rule."""
        domain = host[-self.longest_host - 1 :]
        while domain:
            if len(domain) <= self.longest_host:
                yield domain
            domain = domain.partition(b".")[2]


def index_url_rules(rules: DataFrame, digest_bits: int = 64) -> UrlRules:
    """Index rows of ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``.

    A null path fits every path. Rules without a host or with any other verdict are ignored, and where a rule is
    given with both verdicts, it blocks.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    lengths = rules.groupBy(F.col("host").alias("key")).agg(
        F.collect_set(F.octet_length("path")).alias("value")
    )
    verdicts = rules.groupBy(F.concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("value")
    )
    longest_host = rules.agg(F.max(F.octet_length("host"))).first()[0] or 0
    return UrlRules(
        build_digest_array(lengths, digest_bits),
        build_digest_array(verdicts, digest_bits),
        longest_host,
    )


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the ``rule`` that decides and its ``verdict``.

    The host is everything from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. A rule fits
    its host and all subdomains if the path begins with the rule's. The longest rule wins, and of equally long ones
    that with the longer host. Without a rule, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and fits no rule. Rows are judged one by one, so
    repeats stay. Columns with the names of the added ones are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH, part), F.lit(""))
        for part in (1, 2)
    )
    best_fits = F.arrow_udf(
        lambda hosts, paths: rules.best_fits(hosts, paths),
        "rule binary, verdict string",
    )
    return (
        pages.withColumns({"host": _lower_ascii(host), "path": path})
        .withColumn(
            "rule",
            best_fits(F.col("host").cast("binary"), F.col("path").cast("binary")),
        )
        .withColumns(
            {
                "rule": F.col("rule.rule").cast("string"),
                "verdict": F.coalesce("rule.verdict", F.lit(default)),
            }
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
