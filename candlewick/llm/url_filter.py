"""Allow and block lists for page URLs, looked up by rare words instead of tried one by one.

Each rule is a regular expression with the words that every URL it fits must contain. The index files
a rule under the word that the fewest URLs contain. A URL's own words then fetch the few rules that
can fit, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^./?#=&_-]+"
# The rules and their index are sent to every executor, so their number has a bound.
MAX_RULES = 500_000


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; every URL that fits has all of ``words``.
    ``listed`` rules name a host and path; the others apply only where no listed rule fits."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    listed: bool = True


def address_rule(verdict: str, address: str) -> Rule:
    """A rule such as ``example.org/es/``: the host with its subdomains, and paths that start so."""
    host, slash, path = address.partition("/")
    # The last word of the path may go on in the URL, so it only counts if a separator ends it.
    words = re.findall(WORD, host) + re.findall(WORD + r"(?=[./_-])", path)
    return Rule(address, verdict, rf"\A(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(words))


def host_word_rule(word: str) -> Rule:
    """Blocks hosts that have ``word`` between dots or hyphens."""
    return Rule(word, "block", rf"\A(?:[^/]*[.-])?{re.escape(word)}[.-]", (word,), listed=False)


# Words in host names that mark advertising, gambling, pill and adult sites.
JUNK_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def index_by_rarest_word(addresses: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """File each rule under its word that the fewest rows of ``addresses`` (host, path) contain."""
    words = addresses.sparkSession.createDataFrame(
        [(w,) for w in sorted({w for rule in rules for w in rule.words})], "word string")
    own = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(WORD), 0))
    found = addresses.select(F.explode(own).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in found.join(words, "word", "left_semi").collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words, key=lambda w: (counts.get(w, 0), w))].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, replacing columns of these names.

    The listed rule with the longest name that fits decides; of equal ones the later name in
    alphabetical order. ``rule`` names it, and is null where none fits: then an unlisted rule that
    fits gives the verdict, else ``otherwise``. A null URL, or one without ``://``, has an empty
    host and path, which no rule fits. Repeated rows each get their verdict.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules fit in the index")
    if any(not rule.words for rule in rules):
        raise ValueError("every rule needs a word")
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    index = index_by_rarest_word(pages.select("host", "path"), rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        def decide(address: str) -> tuple[str | None, str]:
            fits = [rule for word in set(re.findall(WORD, address)) for rule in index.get(word, ())
                    if re.search(rule.pattern, address)]
            listed = max((r for r in fits if r.listed), key=lambda r: (len(r.name), r.name), default=None)
            if listed:
                return listed.name, listed.verdict
            return None, min((r.verdict for r in fits), default=otherwise)

        return pd.DataFrame([decide(a) for a in hosts + paths], columns=["rule", "verdict"])

    return (pages.withColumn("verdict", judge("host", "path"))
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))
