"""Allow or block URLs: a curated list first, association rules mined from labelled URLs for the rest.

FP-growth finds combinations of URL parts (words of the host and path, scheme, ...) that go
with a verdict. Rules below a least support or confidence are dropped, and so is a rule
that a simpler one with at least its confidence covers. An index from part to rules finds
the rules that fit a URL by counting parts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import read

#: Verdicts for a host with all its subdomains, below a path.
CURATED = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: dict[str, str] = CURATED) -> Column:
    """The longest rule that fits, or NULL. ``rules`` is a short list; it becomes one expression."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        of, below = rule.split("/", 1)
        fits.append(F.when(((host == of) | host.endswith("." + of)) & path.startswith("/" + below), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _as(role: str) -> Callable[[Column], Column]:
    return lambda word: F.concat(F.lit(f"{role}="), word)


def url_parts(url: Column) -> Column:
    """The parts of a URL that rules speak of: all words of host and path, without numbers, and a few others by their role."""
    parts = {
        "scheme": F.regexp_extract(url, "^([A-Za-z0-9+.-]*)://", 1),
        "query": F.regexp_extract(url, "\\?([^=&#]*)", 1),
        "anchor": F.when(url.contains("#"), "yes"),
    }
    named = F.array(*[F.when(value != "", _as(name)(value)) for name, value in parts.items()])
    for name, value in (("host", host_of(url)), ("path", path_of(url))):
        words = F.filter(F.split(value, "[^\\p{L}\\p{N}]+"), lambda word: ~word.rlike("^[0-9]*$"))
        named = F.concat(named, F.coalesce(F.transform(words, _as(name)), F.array()))
    return F.array_distinct(F.array_compact(named))


def document_number(url: Column) -> Column:
    """The number that ends a URL's path, before any file ending or slash: the ``doc_id`` of the page's text."""
    return F.regexp_extract(path_of(url), "/([0-9]+)(?:\\.[^./]*)?/?$", 1).try_cast("bigint")


@dataclass(frozen=True)
class UrlRule:
    """``parts`` has groups of parts that always came together; a URL needs one of each."""

    parts: frozenset[tuple[str, ...]]
    verdict: str
    confidence: float
    support: float


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> list[UrlRule]:
    """Rules from ``labelled`` (``url``, ``verdict``), best first.

    All parts of a URL are searched together, however many it has. Parts too rare for any rule are
    left out first, and parts that come in exactly the same URLs count as one: no combination of
    them says more than each alone. No labels give no rules.
    """
    parts = labelled.where("url IS NOT NULL AND verdict IS NOT NULL").select("verdict", url_parts(F.col("url")).alias("parts"))
    least = ceil(min_support * parts.count())
    if not least:
        return []
    where = F.struct(F.count("*"), *[F.sum(F.xxhash64(F.lit(i), "verdict", "parts").cast("decimal(20,0)")) for i in range(2)])
    common = parts.select("*", F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("urls"), where.alias("where"))
    together = common.where(F.col("urls") >= least).groupBy("where").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    groups = {group[0]: tuple(group) for (group,) in together.select("parts").collect()}
    firsts = F.array_intersect("parts", F.lit(sorted(groups)).cast("array<string>"))
    items = parts.select(F.concat(firsts, F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith("verdict="))
    rules = [
        UrlRule(frozenset(groups[p] for p in r["antecedent"]), r["consequent"][0].removeprefix("verdict="), r["confidence"], r["support"])
        for r in found.collect()
    ]
    kept: dict[frozenset[tuple[str, ...]], UrlRule] = {}
    for rule in sorted(rules, key=lambda r: (len(r.parts), -r.confidence, sorted(r.parts))):
        simpler = (kept.get(rule.parts - {part}) for part in rule.parts)
        covered = any(s and s.verdict == rule.verdict and s.confidence >= rule.confidence for s in simpler)
        if not covered:
            kept[rule.parts] = rule
    return sorted(kept.values(), key=lambda r: (-r.confidence, -r.support, -len(r.parts), sorted(r.parts)))


def judge(parts: Column, rules: list[UrlRule], default: str = DEFAULT) -> Column:
    """The verdict of the best rule all of whose parts are there, else ``default``."""
    index: dict[tuple[str, ...], list[int]] = defaultdict(list)
    for number, rule in enumerate(rules):
        for group in rule.parts:
            index[group].append(number)
    index = dict(index)
    group_of = {part: group for group in index for part in group}

    def verdict(own) -> str:
        groups = {group_of[part] for part in (() if own is None else own) if part in group_of}
        hits = Counter(number for group in groups for number in index[group])
        best = min((number for number, n in hits.items() if n == len(rules[number].parts)), default=None)
        return default if best is None else rules[best].verdict

    @F.pandas_udf("string")
    def verdicts(all_parts: pd.Series) -> pd.Series:
        return all_parts.map(verdict, na_action=None).astype(object)

    return verdicts(parts)


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url`` and ``verdict`` of the ``pages`` whose text has a label: bad or toxic texts are to be blocked."""
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    by_document = labels.groupBy("doc_id").agg(F.max(bad).alias("bad"))
    numbered = pages.select("url", document_number(F.col("url")).alias("doc_id"))
    return numbered.join(by_document, "doc_id").select("url", F.when(F.col("bad"), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, curated rule and verdict of every page.

    Pages that the curated list leaves open are judged by rules mined from the labels of the
    documents. A missing URL, or one without a host, gets the default unless a rule fits.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = mine_rules(labelled_urls(pages, read(spark, data_dir, "labels")))
    pages = pages.withColumn("rule", curated_rule(F.col("host"), F.col("path")))
    listed = F.element_at(F.create_map(*[F.lit(x) for item in CURATED.items() for x in item]), F.col("rule"))
    mined = judge(url_parts(F.coalesce("url", F.lit(""))), rules)
    return pages.select("page_id", "host", "path", "rule", F.coalesce(listed, mined).alias("verdict"))
