"""URL filtering: prefix rules and listed addresses behind one blocked Bloom filter."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS_PER_KEY = 12
BLOCK_BITS = 512
PROBES = 7
MOST_FILTER_BYTES = 8 << 20
# Parameters that advertisers and mailing services add to links.
TRACKING = r"^(?i)(utm_[a-z]+|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for an address; null without host.

    The scheme, ``www.`` or ``m.``, a final ``/`` or ``.html`` and the fragment go.  Of the query, which may name the
    article, only parameters that track readers go; the others are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    named = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(named) > 0, F.concat(F.lit("?"), F.array_join(named, "&"))).otherwise("")
    return F.when(host != "", F.concat(F.lit("="), host, F.regexp_replace(url_path(url), r"(\.html?|/)$", ""), query))


def _bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of a key and its bits there."""
    spread = F.xxhash64(key, F.lit("bits"))
    bits = [F.shiftrightunsigned(spread, 9 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(PROBES)]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits


class BloomFilter:
    """A blocked Bloom filter: all bits of a key lie in one block, one cache line wide.

    It is built by the executors and never larger than ``most_bytes``.  A list too long
    for that gets fewer bits for each key and so more false hits, which the exact join
    behind the filter removes; a listed key is never missed.
    """

    def __init__(self, keys: DataFrame, most_bytes: int = MOST_FILTER_BYTES):
        column = F.col(keys.columns[0])
        self.blocks = max(1, min(most_bytes * 8, keys.count() * BITS_PER_KEY) // BLOCK_BITS)
        block, bits = _bits(column, self.blocks)
        word = block * (BLOCK_BITS // 64)
        places = keys.select(F.explode(F.array(*[word * 64 + b for b in bits])).alias("bit"))
        words = places.groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("mask")).toPandas()
        self.words = np.zeros(self.blocks * (BLOCK_BITS // 64), dtype="int64")
        self.words[words["word"].to_numpy("int64")] = words["mask"].to_numpy("int64")

    def may_contain(self, key: Column) -> Column:
        """Whether a key may be listed; false is certain."""
        words = self.words

        @pandas_udf("boolean")
        def probe(block: pd.Series, *bits: pd.Series) -> pd.Series:
            hit = np.ones(len(block), dtype=bool)
            for bit in bits:
                at = bit.to_numpy("int64")
                hit &= (words[block.to_numpy("int64") * (BLOCK_BITS // 64) + (at >> 6)] >> (at & 63)) & 1 == 1
            return pd.Series(hit)

        block, bits = _bits(key, self.blocks)
        return probe(block, *bits)


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, id_col: str = "page_id",
               url_col: str = "url", most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all
    subdomains where the path starts with the rule's, and the longest fitting rule
    decides.  An address without fitting rule is blocked if its canonical form is in
    ``listed`` (one column, canonical addresses), else allowed.

    Every address is looked up under each form a list entry could have: its canonical
    form, and each parent domain with each path length that occurs in the rules.  The
    filter drops nearly all of these before the exact join.

    Null urls, and those without ``://``, have empty host and path and are allowed
    unless listed.  Each input row gives one row, repeated ids included; an empty
    table gives an empty result.
    """
    entries = rules.select(F.concat("host", "path").alias("key"), F.lower("verdict").alias("verdict"),
                           F.length("path").alias("path_length"))
    lengths = sorted(r[0] for r in entries.select("path_length").distinct().collect())
    list_keys = entries.groupBy("key").agg(F.max("verdict").alias("entry")).union(
        listed.toDF("key").where("key IS NOT NULL").distinct()
        .withColumn("entry", F.lit("listed")))
    bloom = BloomFilter(list_keys.select("key"), most_filter_bytes)

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.coalesce(canonical_url(F.col("url")), F.lit("")).alias("canonical"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or
                                [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(parents, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))
    addresses = rows.select("host", "path", "canonical").distinct()
    lookups = addresses.select("host", "path", "canonical", F.explode(
        F.array_compact(F.array_append(keys, F.col("canonical")))).alias("key"))
    hits = lookups.where(bloom.may_contain(F.col("key"))).join(list_keys, "key")
    is_rule = F.col("entry") != "listed"
    best = hits.groupBy("host", "path", "canonical").agg(
        F.max(F.when(is_rule, F.struct(F.length("key"), "key", "entry"))).alias("rule"),
        F.max(~is_rule).alias("is_listed"))
    return rows.join(best, ["host", "path", "canonical"], "left").select(
        "page_id", "host", "path", F.col("rule.key").alias("rule"),
        F.coalesce("rule.entry", F.when(F.col("is_listed"), "block"), F.lit("allow")).alias("verdict"))
