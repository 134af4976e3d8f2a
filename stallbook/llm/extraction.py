"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Since pages
on a site share templates, each page votes for the path of its best container. Votes are aggregated
per host, and a second pass extracts the container at a consensus path. Host-wide boilerplate is
detected first, so it can neither win the vote nor remain in the selected container.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.furniture import page_fingerprints, subject_hash, remove_boilerplate
from stallbook.llm.html_layout import Page, select_best_container
from stallbook.operators.keyed import join_aggregated
from stallbook.sources.scratch import materialize, staged

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"


def url_host() -> Column:
    """Return the lowercase host of ``url`` without "www.", or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host")


def find_host_boilerplate(
    pages: DataFrame, *, min_share: float = 0.4, min_subjects: int = 3
) -> DataFrame:
    """Return fingerprints of notices, footers and comment threads per ``host``, as ``furniture``.

    A fingerprint must appear on at least ``min_share`` of the host's pages, which limits a host to
    ``1 / min_share`` times its average fingerprints per page. Those pages must also span at least
    ``min_subjects`` distinct subjects, estimated with a 64-bit bitmap, so that a heavily duplicated
    article is not treated as boilerplate.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be within (0, 1]")

    def fingerprint_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"subject": pa.int64(), "marks": pa.list_(pa.int64())})
        for batch in batches:
            parsed = (Page(html.as_py()) for html in batch["html"])
            rows = [
                {"subject": subject_hash(page), "marks": page_fingerprints(page)}
                for page in parsed
            ]
            yield pa.RecordBatch.from_pylist(rows, schema).append_column(
                "host", batch["host"]
            )

    host_pages = pages.select(url_host(), "html").dropna()
    fingerprints = host_pages.mapInArrow(
        fingerprint_pages, "subject long, marks array<long>, host string"
    )
    # Add a null sentinel fingerprint to every page; its count is the host's page count.
    exploded = fingerprints.withColumn("mark", F.explode(F.array_append("marks", None)))
    n_subjects = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, int(subject & 63))"))
    ).alias("subjects")
    stats = exploded.groupBy("host", "mark").agg(F.count("*").alias("n"), n_subjects)
    with staged(
        pages.sparkSession, stats.filter(F.col("subjects") >= min_subjects)
    ) as counts:
        host_sizes = counts.filter(F.col("mark").isNull()).select(
            "host", F.col("n").alias("size")
        )
        frequent = (
            counts.dropna()
            .join(host_sizes, "host")
            .filter(F.col("n") >= F.col("size") * min_share)
        )
        return materialize(
            frequent.groupBy("host").agg(F.collect_list("mark").alias("furniture"))
        )


def find_consensus_paths(
    pages: DataFrame,
    boilerplate: DataFrame | None = None,
    *,
    min_share: float = 0.25,
    min_votes: int = 2,
) -> DataFrame:
    """Return the consensus ``paths`` for each ``host``, ordered by descending vote count.

    A path needs at least ``min_votes`` votes and ``min_share`` of the host's total, so at most
    ``1 / min_share`` paths qualify. Each includes its container's most frequent label, with digits
    kept to distinguish containers such as "col1" and "col2". Votes are pre-aggregated within tasks.
    ``boilerplate`` is removed before voting and defaults to ``find_host_boilerplate(pages)``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be within (0, 1]")

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(("path", "label"), pa.string()))
        for batch in batches:
            best = (select_best_container(page.containers) for page in _read(batch))
            rows = [
                {"path": c.path, "label": c.label} if c and c.score else {}
                for c in best
            ]
            yield pa.RecordBatch.from_pylist(rows, schema).append_column(
                "host", batch["host"]
            )

    boilerplate = find_host_boilerplate(pages) if boilerplate is None else boilerplate
    host_pages = (
        pages.select(url_host(), "html").dropna().join(boilerplate, "host", "left")
    )
    votes = host_pages.mapInArrow(
        emit_votes, "path string, label string, host string"
    ).dropna()
    most_common_label = F.min(F.struct(-F.col("count"), "label"))["label"].alias(
        "label"
    )
    label_counts = votes.groupBy("host", "path", "label").count()
    by_path = label_counts.groupBy("host", "path")
    path_counts = materialize(by_path.agg(F.sum("count").alias("n"), most_common_label))
    host_totals = path_counts.groupBy("host").agg(F.sum("n").alias("turnout"))
    threshold = F.greatest(F.col("turnout") * min_share, F.lit(min_votes))
    consensus = join_aggregated(path_counts, host_totals, ["host"]).filter(
        F.col("n") >= threshold
    )
    sort_entry = F.struct(-F.col("n"), F.struct("path", "label").alias("winner"))
    ranked_paths = F.sort_array(F.collect_list(sort_entry))["winner"]
    return materialize(consensus.groupBy("host").agg(ranked_paths.alias("paths")))


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    boilerplate: DataFrame | None = None,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and source container ``path``.

    The text is the article's blocks joined by blank lines, excluding markup, menus, headers,
    footers, sidebars, notices, ads, forms and comments. A page with none of its host's ``paths``
    falls back to its own best container, and ``by_consensus`` is false. By default, ``paths`` and
    ``boilerplate`` come from ``find_consensus_paths`` and ``find_host_boilerplate`` on ``pages``.

    Null or empty HTML yields empty text and a null path; long or malformed HTML is parsed in full.
    Pages without a host use their own best container. Duplicate rows each vote and each produce an
    output row, and tied paths are ordered by code point. Extra columns are ignored, and empty input
    yields an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
        )
        for batch in batches:
            rows = zip(_read(batch), batch["paths"].to_pylist(), strict=True)
            extracted = [
                _extract_page_text(page, host_paths or ()) for page, host_paths in rows
            ]
            columns = (
                batch.columns[:2]
                + pa.RecordBatch.from_pylist(extracted, schema).columns
            )
            yield pa.record_batch(columns, ["page_id", "url", *schema.names])

    boilerplate = find_host_boilerplate(pages) if boilerplate is None else boilerplate
    paths = find_consensus_paths(pages, boilerplate) if paths is None else paths
    templates = materialize(paths.join(boilerplate, "host", "full"))
    host_pages = pages.select("page_id", "url", "html", url_host()).join(
        templates, "host", "left"
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    return host_pages.select("page_id", "url", "html", "paths", "furniture").mapInArrow(
        extract_batches,
        f"page_id {id_type}, url string, text string, path string, by_consensus boolean",
    )


def _read(batch: pa.RecordBatch) -> Iterator[Page]:
    for html, fingerprints in zip(batch["html"], batch["furniture"], strict=True):
        yield remove_boilerplate(Page(html.as_py() or ""), fingerprints.as_py())


def _extract_page_text(page: Page, consensus_paths: Sequence[dict]) -> dict:
    if not page.containers:
        return {"text": "", "by_consensus": False}
    by_path = page.by_path()
    matched = next(
        (entry for entry in consensus_paths if entry["path"] in by_path), None
    )
    candidates = by_path[matched["path"]] if matched else page.containers
    best = select_best_container(
        [c for c in candidates if matched and c.label == matched["label"]] or candidates
    )
    # An article may span containers with the same label. Unlabeled tags are too common to merge.
    same_label = (
        [c for c in by_path[best.path] if c.label == best.label]
        if best.label
        else [best]
    )
    parts = [c for c in reversed(same_label) if c.parent is best.parent]
    if best.owns_title:
        blocks, parts = [], parts[parts.index(best) :]
    else:
        blocks = page.title_above(parts[0])
    blocks += (block for part in parts for block in page.text_of(part))
    return {
        "text": "\n\n".join(blocks),
        "path": best.path,
        "by_consensus": matched is not None,
    }
