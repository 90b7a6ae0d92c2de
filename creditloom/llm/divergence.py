"""Measure term distribution divergence between the sources of a language, and find each source's distinctive terms.

Texts are scanned once and never shuffled, and only non-zero counts are stored (`term_counts`). All terms absent
from a source have the same smoothed share in it, so their contribution is summed in closed form.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import text_or_empty
from creditloom.llm.staging import stored
from creditloom.llm.term_counts import common_term_counts
from creditloom.sources.files import temporary_folder

# Shares are fixed-point integers with this scale, so sums are exact.
SHARE_SCALE = 1_000_000_000

_DISTANCE_SCHEMA = "lang string, source string, item string, value bigint"
_MAX_MATRIX_CELLS = 1 << 20

DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n_uses,
           1 + 1000000000::HUGEINT * (n_uses + 5) // sum(n_uses + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
),
findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n_uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
"""


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms with a document frequency of at least `min_documents`. `smoothing` is added
    to each of their counts, and up to `top_terms` terms are reported per source. The other settings only affect
    partitioning: blocks of about `block_sources` sources are paired in tiles of about `tile_counts` counts per block.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    block_sources: int = 128
    tile_counts: int = 1 << 15


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per `lang` and `source`, with columns `part`, `item`, `value` and a 1-based `rank`.

    A term's share in a source or language is 1 + floor(`SHARE_SCALE` x smoothed count / total smoothed count). Rows
    with `part` 'pair' give the L1 distance between the source's shares and those of each other source in the language.
    Rows with `part` 'term' give the terms used by the source whose share most exceeds their language-wide share.

    Null `text`, `lang` and `source` are treated as empty strings, and other columns are not read. Texts are never
    truncated and rows are not deduplicated. A source without terms is compared like any other, and all distances are
    0 when a language's vocabulary is empty. Ties are broken by `item` in UTF-8 order. Empty input gives empty output.
    """
    key_cols = [text_or_empty(name).alias(name) for name in ("lang", "source")]
    docs = docs.select(*key_cols, "text")
    with temporary_folder(docs.sparkSession, "divergence") as temp_dir:
        distinct_sources = stored(docs.drop("text").distinct(), temp_dir)
        source_id = _hash_source_id(distinct_sources)
        term_counts = stored(
            common_term_counts(docs.select("*", source_id), config.min_documents),
            temp_dir,
        )
        sources = stored(
            _summarise_sources(
                distinct_sources.select("*", source_id), term_counts, config
            ),
            temp_dir,
        )
        shares = term_counts.join(sources, ["lang", "source_id"]).withColumn(
            "share", _smoothed_share("uses", "total", config)
        )
        excess_share = F.col("share") - _smoothed_share(
            "lang_uses", "lang_total", config
        )
        term_scores = shares.select(
            "lang", "source", F.col("term").alias("item"), excess_share.alias("value")
        )
        top_terms = _rank_findings(term_scores.where("value > 0"), "term").where(
            F.col("rank") <= config.top_terms
        )
        return stored(
            _rank_findings(
                _compute_pairwise_distances(shares, sources, config), "pair"
            ).union(top_terms)
        )


def _hash_source_id(distinct_sources: DataFrame) -> Column:
    """Hash the source name with the first salt that is collision-free per language, to avoid joining the texts."""
    hashes = (
        F.xxhash64(F.lit(salt), "source").alias("source_id")
        for salt in itertools.count()
    )
    return next(
        candidate
        for candidate in hashes
        if distinct_sources.groupBy("lang", candidate)
        .count()
        .where("count > 1")
        .isEmpty()
    )


def _smoothed_share(uses: str, total: str, config: AuditConfig) -> Column:
    """Return the smoothed share, using decimals for the rare counts where scaling by `SHARE_SCALE` overflows bigint."""
    count = f"bigint({uses} + {config.smoothing})"
    divisor = f"greatest({total} + {config.smoothing} * n_terms, 1)"
    bigint_expr, decimal_expr = (
        f"({operand} * {SHARE_SCALE}) div {divisor}"
        for operand in (count, f"CAST({count} AS DECIMAL(20, 0))")
    )
    return F.expr(
        f"1 + IF({count} < {2**63 // SHARE_SCALE}, {bigint_expr}, {decimal_expr})"
    )


def _summarise_sources(
    distinct_sources: DataFrame, cells: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return each source with its `total` count of vocabulary terms, its `block` and its language's statistics."""
    aggregates = (
        F.sum("uses").alias("total"),
        F.count("*").alias("n_counts"),
        F.count_if("is_first").alias("n_first"),
    )
    sources = distinct_sources.join(
        cells.groupBy("lang", "source_id").agg(*aggregates),
        ["lang", "source_id"],
        "left",
    ).fillna(0)
    counts_per_block = F.least(
        F.sum("n_counts"), F.max("n_counts") * config.block_sources
    )
    language_stats = sources.groupBy("lang").agg(
        F.sum("n_first").alias("n_terms"),
        F.sum("total").alias("lang_total"),
        F.ceil(F.count("*") / config.block_sources).alias("n_blocks"),
        F.greatest(F.ceil(counts_per_block / config.tile_counts), F.lit(1)).alias(
            "n_shards"
        ),
    )
    return sources.join(language_stats, "lang").withColumn(
        "block", F.pmod("source_id", "n_blocks")
    )


def _compute_pairwise_distances(
    shares: DataFrame, sources: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the L1 distance between every pair of sources in the same language.

    A tile covers two blocks of sources and one shard of terms, so a large language or source is spread across many
    tasks and per-term source pairs are never materialised. Rows with a null term list the sources, each with its
    default share for a count of 0.
    """
    common_cols = ["lang", "source", "block", "n_blocks", "n_terms"]
    term_rows = shares.select(
        *common_cols,
        "term",
        "share",
        F.pmod(F.xxhash64("term"), "n_shards").alias("shard"),
    )
    source_rows = sources.select(
        *common_cols,
        F.lit(None),
        _smoothed_share("0", "total", config),
        _explode_range("n_shards"),
    )
    paired = term_rows.union(source_rows).withColumn(
        "other", _explode_range("n_blocks")
    )
    tiles = paired.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    by_tile = tiles.drop("other", "n_blocks").groupBy("lang", "shard", "low", "high")
    partial_distances = by_tile.applyInArrow(_compute_tile_distances, _DISTANCE_SCHEMA)
    return partial_distances.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to each pair's distance, relative to a baseline in which all counts are 0."""
    source_rows = tile.filter(pc.is_null(tile["term"]))
    term_rows = tile.filter(pc.is_valid(tile["term"]))
    [tile_info], default_shares = (
        source_rows.slice(0, 1).to_pylist(),
        source_rows["share"].to_numpy(),
    )
    default_diffs = np.abs(default_shares[:, None] - default_shares)
    distances = default_diffs * (tile_info["n_terms"] if tile_info["shard"] == 0 else 0)

    source_idx = pc.index_in(term_rows["source"], source_rows["source"]).to_numpy()
    shares = term_rows["share"].to_numpy()
    term_idx = pc.index_in(term_rows["term"], term_rows["term"].unique()).to_numpy()
    chunk_ids, row_idx = np.divmod(
        term_idx, max(1, _MAX_MATRIX_CELLS // len(source_rows))
    )
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        observed = np.zeros((row_idx[in_chunk].max() + 1, len(source_rows)), np.int64)
        observed[row_idx[in_chunk], source_idx[in_chunk]] = shares[in_chunk]
        matrix = np.where(observed > 0, observed, default_shares)
        for a in np.unique(source_idx[in_chunk]):
            used_terms = np.flatnonzero(observed[:, a])
            # Count a term used by both sources only once, under the source with the lower index.
            is_new = (observed[used_terms] == 0) | (np.arange(len(source_rows)) > a)
            delta = (
                (
                    np.abs(matrix[used_terms] - matrix[used_terms, a, None])
                    - default_diffs[a]
                )
                * is_new
            ).sum(axis=0)
            distances[a] += delta
            distances[:, a] += delta

    blocks = source_rows["block"].to_numpy()
    a, b = np.nonzero(
        (blocks[:, None] != blocks)
        if tile_info["low"] < tile_info["high"]
        else ~np.eye(len(source_rows), dtype=bool)
    )
    pairs = (
        source_rows.select(["lang", "source"])
        .take(a)
        .append_column("item", source_rows["source"].take(b))
    )
    return pairs.append_column("value", pa.array(distances[a, b]))


def _rank_findings(findings: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    return findings.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
