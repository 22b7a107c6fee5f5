"""Judge web addresses: site rules first, then a weighted vocabulary of terms."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches

#: One of these terms in an address is enough to block it.
STRICT_TERMS = ("porn", "porno", "xxx", "adult-x", "hentai", "milf", "escorts", "camgirls", "warez", "torrents", "spam")
#: Two different terms of these are enough.
SOFT_TERMS = (
    "ads", "adult", "bets", "betting", "bonus", "casino", "cheap", "dating", "free", "gambling", "jackpot", "loans", "lottery",
    "nude", "pharmacy", "pills", "poker", "replica", "sex", "sexy", "slots", "track", "viagra", "win",
)

#: (host, path, verdict): a rule covers its host, all subdomains, and paths that start with its path.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that covers ``host`` and ``path``, as a struct of rule and verdict; null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        out = F.when(covers, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def count_terms(urls: DataFrame, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> DataFrame:
    """Add ``strict_terms`` and ``soft_terms``, the different terms found in column ``url``.

    One Aho-Corasick automaton finds all terms in one pass over an address. A term counts
    where no ASCII letter or digit touches it, whatever its case: ``free-bets`` has two
    terms, ``freebets`` none. Null and empty addresses have no terms. The two columns
    replace columns of these names.
    """
    weights = {**dict.fromkeys(soft, False), **dict.fromkeys(strict, True)}
    kept = urls.drop("strict_terms", "soft_terms")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return map_batches(kept, _term_counter(weights), f"{fields}, strict_terms array<string>, soft_terms array<string>")


def _term_counter(weights: Mapping[str, bool]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term.lower(), term)
        if weights:
            automaton.make_automaton()

        def bounded(url: str, first: int, last: int) -> bool:
            around = url[max(0, first - 1) : first] + url[last + 1 : last + 2]
            return not any(c.isascii() and c.isalnum() for c in around)

        for batch in batches:
            found: tuple[list, list] = ([], [])
            for url in batch.column("url").to_pylist():
                url = (url or "").lower()
                terms = {t for end, t in automaton.iter(url) if bounded(url, end - len(t) + 1, end)} if weights and url else set()
                found[0].append(sorted(t for t in terms if weights[t]))
                found[1].append(sorted(t for t in terms if not weights[t]))
            columns = [*batch.columns, *(pa.array(x, pa.list_(pa.string())) for x in found)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "strict_terms", "soft_terms"])

    return run


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES, strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to rows with a ``url``.

    The longest site rule that covers an address decides. Without one, a strict term or
    ``soft_limit`` different soft terms block it.
    """
    judged = count_terms(pages, strict, soft).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    bad = (F.size("strict_terms") > 0) | (F.size("soft_terms") >= soft_limit)
    return judged.withColumns({
        "rule": rule["rule"], "verdict": F.coalesce(rule["verdict"], F.when(bad, "block").otherwise("allow")),
    })


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on the address of every page, with the rule or the terms behind it."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")
