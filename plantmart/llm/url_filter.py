"""Page filter by host and path rules, and by a weighted vocabulary of URL terms.

The vocabulary is searched with an Aho-Corasick automaton.  A term counts only
as a whole word of the URL: the characters beside it must not be letters (or
digits beside a digit).  One strict term, or several distinct soft ones, reject a URL.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import add_columns

#: Words of urls in English, German, French and Spanish: weight 2 for adult content, gambling, counterfeit medicine, fraud and
#: malware, 1 for advertising, tracking and bargains.
TERMS_FILE = Path(__file__).with_name("url_terms.csv")

#: (host, path prefix, verdict): for the host with its subdomains.
Rule = tuple[str, str, str]


def read_terms(path: str | Path = TERMS_FILE) -> dict[str, int]:
    """The weight of each term from a CSV file with the columns term and weight."""
    with open(path, encoding="utf-8", newline="") as file:
        return {row["term"]: int(row["weight"]) for row in csv.DictReader(file)}


def judge_pages(pages: DataFrame, rules: Iterable[Rule], terms: Mapping[str, int] | None = None, limit: int = 2) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each url.

    The longest fitting rule decides; where none fits, the vocabulary does:
    block once the distinct ``terms`` found weigh ``limit`` or more, so that a strict term rejects alone.  A null
    url, or one without ``://``, has an empty host and path, and is judged by its terms like any other.  Existing
    columns named like the results are replaced.
    """
    terms = dict(read_terms() if terms is None else terms)
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    authority = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    host = F.translate(authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    judged = add_columns(pages, "url", lambda: UrlTerms(terms, limit).reject, "rejected_by_terms boolean")
    judged = judged.withColumns({"host": host, "path": path})
    rule = _longest_rule(F.col("host"), F.col("path"), list(rules))
    return (judged.withColumn("rule_found", rule)
            .withColumn("rule", F.col("rule_found.rule"))
            .withColumn("verdict", F.coalesce("rule_found.verdict", F.when(F.col("rejected_by_terms"), "block").otherwise("allow")))
            .drop("rejected_by_terms", "rule_found"))


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found if rules else F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))


class UrlTerms:
    """The automaton over weighted terms."""

    def __init__(self, terms: Mapping[str, int], limit: int):
        self.automaton, self.limit = ahocorasick.Automaton(), limit
        for term, weight in terms.items():
            self.automaton.add_word(term.lower(), (term.lower(), weight))
        self.automaton.make_automaton()

    def reject(self, urls: list[str | None]) -> list[list[bool]]:
        return [[sum(dict(self.found((url or "").lower())).values()) >= self.limit for url in urls]]

    def found(self, url: str) -> list[tuple[str, int]]:
        """The (term, weight) that stand as whole words in a lower-case URL."""
        if not len(self.automaton):
            return []
        hits = []
        for end, (term, weight) in self.automaton.iter(url):
            start = end + 1 - len(term)
            if not (start and _joined(url[start - 1], url[start])) and not (end + 1 < len(url) and _joined(url[end], url[end + 1])):
                hits.append((term, weight))
        return hits


def _joined(left: str, right: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return left.isalpha() and right.isalpha() or left.isdigit() and right.isdigit()
