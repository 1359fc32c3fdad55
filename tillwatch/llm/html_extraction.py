"""Main text extraction from web pages using per-host wrapper induction."""

import json
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tillwatch.llm.arrays import Batches, split_batches_by_size
from tillwatch.llm.article_slots import ArticleExtractor
from tillwatch.llm.html_tokens import parse
from tillwatch.llm.steps import stored_step
from tillwatch.llm.tables import valid_utf8_text
from tillwatch.llm.wrappers import COMMON_SHARE, Wrapper, outline_of, page_counts
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize, materialize_measured

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"

# Pages with the same title and at least this word-level Jaccard similarity are near-duplicates,
# and count only once during wrapper induction.
_DUPLICATE_THRESHOLD = 0.6

# Maximum number of a host's partial wrappers merged in one task.
_FAN_IN = 32

_OUTLINE_SCHEMA = "host string, part bigint, draw bigint, title string, words array<int>, outline string"
_COUNTS_TYPE = "array<struct<is_name: boolean, checksum: bigint, pages: bigint>>"
_PARTITION_SCHEMA = (
    f"host string, part bigint, n_pages bigint, outlines string, counts {_COUNTS_TYPE}"
)
_PARTIAL_WRAPPER_SCHEMA = "host string, part bigint, wrapper string"


@stored_step
def infer_wrappers(
    pages: DataFrame, pages_per_part: int = 128, bytes_per_part: int = 2**24
) -> DataFrame:
    """Infer a ``wrapper`` and its human-readable ``expression`` for each ``host``.

    All of a host's pages are used, regardless of count or size. They are hash-partitioned with
    approximate limits of ``pages_per_part`` and ``bytes_per_part``, and only their outlines and
    word checksums are shuffled. Text and name frequencies are computed per host, each partition is
    aligned independently, and the partial wrappers are merged, summing their statistics.
    """
    valid_pages = _with_host(pages).where(col("host").isNotNull() & (col("html") != ""))
    estimated_parts = greatest(
        count("*") / pages_per_part, F.sum(octet_length("html")) / bytes_per_part
    )
    part_counts = valid_pages.groupBy("host").agg(
        ceil(estimated_parts).alias("n_parts")
    )
    part_counts, metrics = materialize_measured(part_counts, n_parts=F.max("n_parts"))
    partitioned = lookup_join(valid_pages, part_counts, ["host"]).withColumn(
        "draw", xxhash64("url", "html")
    )
    partitioned = partitioned.select(
        "host", pmod("draw", "n_parts").alias("part"), "draw", "html"
    )
    outlines = partitioned.mapInArrow(_build_outlines, _OUTLINE_SCHEMA)
    partitions = materialize(
        _repartition_and_sort(outlines, "draw").mapInArrow(
            _aggregate_outlines, _PARTITION_SCHEMA
        )
    )

    with_host_counts = lookup_join(
        partitions.drop("counts"), _host_counts(partitions), ["host"]
    )
    wrappers = _repartition_and_sort(with_host_counts).mapInArrow(
        _infer_wrappers, _PARTIAL_WRAPPER_SCHEMA
    )
    n_parts = metrics["n_parts"] or 1
    while True:
        wrappers = wrappers.selectExpr(
            "host", f"part DIV {_FAN_IN} part", "part rank", "wrapper"
        )
        wrappers = _repartition_and_sort(wrappers, "rank").mapInArrow(
            _merge, f"{_PARTIAL_WRAPPER_SCHEMA}, expression string"
        )
        if (n_parts := -(-n_parts // _FAN_IN)) == 1:
            return wrappers.drop("part")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted article ``text`` and ``n_chars`` for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded and whitespace is collapsed to single spaces. Pass ``wrappers``
    to reuse those from an earlier crawl; otherwise they are inferred from ``pages``.

    If a page's host is unknown or has no wrapper, extraction relies on that page alone. Null HTML
    yields empty text. Null and duplicate ids are passed through, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = lookup_join(
        _with_host(pages), wrappers.select("host", "wrapper"), ["host"], "left"
    )
    extracted = joined.drop("host").mapInArrow(
        _extract_articles, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    page_id = col("page_id").cast("bigint")
    return pages.select(page_id, "url", valid_utf8_text("html"), host.alias("host"))


def _repartition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    return df.repartition("host", "part").sortWithinPartitions(
        "host", "part", *sort_columns
    )


def _group_by_partition(
    batches: Batches, size_column: str
) -> Iterator[tuple[tuple[str, int], Iterator[dict]]]:
    rows = (
        row
        for batch in split_batches_by_size(batches, size_column)
        for row in batch.to_pylist()
    )
    return groupby(rows, itemgetter("host", "part"))


def _build_outlines(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html"):
        titles, word_checksums, outlines = [], [], []
        for page in map(parse, batch["html"].to_pylist()):
            text = " ".join(node.text for node in page.walk())
            titles.append(page.title)
            word_checksums.append(list(map(zlib.crc32, set(text.encode().split()))))
            outlines.append(json.dumps(outline_of(page), separators=(",", ":")))
        checksum_array = pa.array(word_checksums, pa.list_(pa.uint32())).view(
            pa.list_(pa.int32())
        )
        yield (
            batch.drop_columns("html")
            .append_column("title", pa.array(titles))
            .append_column("words", checksum_array)
            .append_column("outline", pa.array(outlines))
        )


def _aggregate_outlines(batches: Batches) -> Batches:
    count_type = pa.struct(
        {"is_name": pa.bool_(), "checksum": pa.int64(), "pages": pa.int64()}
    )
    for (host, part), pages in _group_by_partition(batches, "outline"):
        outlines = list(_deduplicate_outlines(pages))
        text_counts, name_counts = page_counts(map(json.loads, outlines))
        counts = [(False, *item) for item in text_counts.items()] + [
            (True, *item) for item in name_counts.items()
        ]
        row = {"host": host, "part": part, "n_pages": len(outlines)}
        batch = pa.RecordBatch.from_pylist(
            [row | {"outlines": f"[{','.join(outlines)}]"}]
        )
        yield batch.append_column("counts", pa.array([counts], pa.list_(count_type)))


def _deduplicate_outlines(pages: Iterable[dict]) -> Iterator[str]:
    """Yield outlines, skipping near-duplicates so their article is not mistaken for the template."""
    seen_by_title: dict[str, list[set[int]]] = {}
    for page in pages:
        words, seen_word_sets = set(page["words"]), seen_by_title.setdefault(
            page["title"], []
        )
        if all(
            len(words & other) < _DUPLICATE_THRESHOLD * len(words | other)
            for other in seen_word_sets
        ):
            seen_word_sets.append(words)
            yield page["outline"]


def _host_counts(partitions: DataFrame) -> DataFrame:
    """Count pages per host, in total (``site_pages``) and for each ``common`` text and name.

    Pages are only deduplicated within a partition, so a text counts as recurring only if it appears
    on at least two pages of the same partition.
    """
    totals = partitions.groupBy("host").agg(F.sum("n_pages").alias("site_pages"))
    frequencies = (
        partitions.select("host", inline("counts"))
        .groupBy("host", "is_name", "checksum")
        .agg(F.sum("pages").alias("pages"), F.max("pages").alias("in_one_part"))
        .where("is_name OR in_one_part > 1")
    )
    common = (
        lookup_join(frequencies, totals, ["host"])
        .where(col("pages") >= COMMON_SHARE * col("site_pages"))
        .groupBy("host")
        .agg(collect_list(struct("is_name", "checksum", "pages")).alias("common"))
    )
    return totals.join(common, "host", "left")


def _infer_wrappers(batches: Batches) -> Batches:
    for (host, part), (row,) in _group_by_partition(batches, "outlines"):
        text_counts, name_counts = {}, {}
        for entry in row["common"] or []:
            (name_counts if entry["is_name"] else text_counts)[entry["checksum"]] = (
                entry["pages"]
            )
        wrapper = Wrapper.of_part(
            json.loads(row["outlines"]), row["site_pages"], text_counts, name_counts
        )
        record = {"host": host, "part": part, "wrapper": wrapper.to_json()}
        yield pa.RecordBatch.from_pylist([record])


def _merge(batches: Batches) -> Batches:
    for (host, part), rows in _group_by_partition(batches, "wrapper"):
        wrapper = reduce(
            Wrapper.merge, (Wrapper.from_json(row["wrapper"]) for row in rows)
        )
        record = {"host": host, "part": part, "wrapper": wrapper.to_json()}
        yield pa.RecordBatch.from_pylist([record | {"expression": str(wrapper.root)}])


@lru_cache(256)
def _get_extractor(wrapper: str | None) -> ArticleExtractor:
    return ArticleExtractor(
        Wrapper.from_json(wrapper) if wrapper else Wrapper.infer([parse("")])
    )


def _extract_articles(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html"):
        pages = zip(batch["wrapper"].to_pylist(), batch["html"].to_pylist())
        texts = [_get_extractor(wrapper).read(parse(html)) for wrapper, html in pages]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
