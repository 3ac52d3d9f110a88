"""Extract the main text of web pages by removing each site's template (boilerplate).

Every block-level subtree is hashed, and the hashes are counted per host and per layout within a
host. Subtrees that recur on many pages of a group are removed from that group's pages.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from motionlake.llm.frames import (
    with_lookup_value,
    with_join_hint,
    temp_column_name,
    materialize_table,
    with_struct_fields,
)
from motionlake.llm.html_tree import Page
from motionlake.llm.tokens import split_batches
from motionlake.operators.joins import fits_broadcast

# Sentinel that no subtree hashes to, used to count a group's pages in the same aggregation.
_ANY_PAGE = -1
_SECTION_PATTERN = r"^[^/]*//[^/?#]*/([^/?#]*)/"
_CONTAINER_PATTERN = (
    r"(?i)<(?:article|aside|body|div|footer|header|main|nav|section)(?=[\s>])[^<>]*+"
)
_TAG_AND_CLASS_PATTERN = (
    r"""(?is)^<(\w+)(?:.*?\sclass\s*=\s*("[^"]*"|'[^']*'|\S+))?.*"""
)


@dataclass(frozen=True)
class TemplateThresholds:
    """A subtree is part of a group's template if it occurs on at least ``pages`` pages and in at
    least ``share`` of the group, or on at least ``many_pages`` pages regardless of group size.

    Each page belongs to three groups: its host, and its section and skeleton within that host.
    Articles quote each other, so plain paragraphs and content inside an ``article`` element must
    meet the stricter ``prose_*`` thresholds. Pages with identical main text are counted once.
    """

    pages: int = 3
    share: float = 0.5
    many_pages: int = 5
    prose_pages: int = 6
    prose_share: float = 0.9


class Templates(NamedTuple):
    """``recurring`` lists each ``group``'s template ``subtree``s and whether they can be removed
    from prose (``in_prose``). ``sightings`` maps each page ``key`` to its groups and subtrees.
    """

    recurring: DataFrame
    sightings: DataFrame


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    host = regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return nullif(lower(host), lit(""))


def _group_keys() -> list[Column]:
    """Return a page's host, section and skeleton grouping keys, or nulls if its URL has no host.

    The section is the first directory in the path. The skeleton is the set of container tags and
    their classes, with multi-digit numbers stripped because they are usually page-specific.
    """
    host = extract_host("url")
    section = regexp_extract("url", _SECTION_PATTERN, 1)
    containers = transform(
        regexp_extract_all("html", lit(_CONTAINER_PATTERN), 0),
        lambda tag: regexp_replace(
            regexp_replace(tag, _TAG_AND_CLASS_PATTERN, "$1 $2"), r"\d\d+", ""
        ),
    )
    skeleton = sort_array(array_distinct(containers))
    return [
        when(host.isNotNull(), xxhash64(host, lit(group_type), layout))
        for group_type, layout in enumerate([host, section, skeleton])
    ]


def _page_key() -> Column:
    return xxhash64("url", "html")


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> Templates:
    """Find the recurring subtrees in each group of pages."""
    hashed = (
        pages.filter(extract_host("url").isNotNull() & col("html").isNotNull())
        .select(_page_key(), array(*_group_keys()), "html")
        .toDF("key", "groups", "text")
        .mapInArrow(
            _hashed, "key long, groups array<long>, body long, subtrees array<long>"
        )
    )
    occurrences = (
        materialize_table(hashed, "page-subtrees")
        .select("key", "body", "subtrees", explode("groups").alias("group"))
        .select("key", "body", "group", explode("subtrees").alias("subtree"))
    )
    counts = occurrences.drop("key").distinct().groupBy("group", "subtree").count()
    counts = materialize_table(
        counts.filter(col("count") >= thresholds.pages), "subtrees"
    )
    is_total = col("subtree") == _ANY_PAGE
    totals = counts.filter(is_total).select("group", col("count").alias("pages"))
    share = col("count") / col("pages")
    in_prose = (col("count") >= thresholds.prose_pages) & (
        share >= thresholds.prose_share
    )
    recurring = (
        counts.filter(~is_total)
        .join(with_join_hint(totals), "group")
        .filter((share >= thresholds.share) | (col("count") >= thresholds.many_pages))
        .select("group", "subtree", in_prose.alias("in_prose"))
    )
    return Templates(materialize_table(recurring, "recurring"), occurrences)


def with_main_text(pages: DataFrame, templates: Templates) -> DataFrame:
    """Add or replace ``text`` and ``template_subtrees``, the number removed from ``html``.

    The text has one block per line in document order, with character references decoded and
    whitespace collapsed. Null or empty HTML gives empty text. Pages whose ``url`` has no host are
    cleaned using only their markup. All rows are preserved, including duplicates, and empty input
    gives empty output. Pages are never truncated, and all articles on a page are kept.

    Small template tables are broadcast to avoid shuffling the pages. Otherwise each page is joined
    with its own recurring subtrees. Both strategies give the same result.
    """
    template_col = temp_column_name("template")
    if fits_broadcast(templates.recurring):
        by_group = defaultdict(dict)
        for group, subtree, in_prose in templates.recurring.collect():
            by_group[group][subtree] = in_prose
        templates_bc = pages.sparkSession.sparkContext.broadcast(dict(by_group))
        pages = pages.withColumn(template_col, array(*_group_keys()))
        text = _extract_text_column(
            template_col,
            lambda groups: [templates_bc.value.get(group, {}) for group in groups],
        )
    else:
        subtree_set = collect_set(struct("subtree", "in_prose")).alias("value")
        matches = templates.sightings.join(templates.recurring, ["group", "subtree"])
        pages = with_lookup_value(
            pages,
            _page_key(),
            materialize_table(matches.groupBy("key").agg(subtree_set), "own"),
            template_col,
        )
        text = _extract_text_column(
            template_col,
            lambda subtrees: [dict(sorted(tuple(s.values()) for s in subtrees))],
        )
    return with_struct_fields(pages, text, ["text", "template_subtrees"]).drop(
        template_col
    )


def _extract_text_column(
    template_col: str, resolve_templates: Callable[[list], list[dict[int, bool]]]
) -> Column:
    @arrow_udf("text string, template_subtrees long")
    def extract(htmls: pa.Array, template_refs: pa.Array) -> pa.Array:
        results = [
            _extract_main_text(
                html.as_py() or "", resolve_templates(refs.as_py() or [])
            )
            for html, refs in zip(htmls, template_refs)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_subtrees": pa.int64()})
        )

    return extract("html", template_col)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with hashes of its main text (from markup only) and its subtrees."""
    for batch in split_batches(batches):
        body_hashes, subtree_hashes = [], []
        for page in map(Page, batch["text"].to_pylist()):
            body_hashes.append(
                xxh3_64_intdigest(page.main_text({})[0].encode(errors="replace")) >> 1
            )
            subtree_hashes.append([_ANY_PAGE, *page.subtrees()])
        columns = [batch["key"], batch["groups"], body_hashes, subtree_hashes]
        yield pa.record_batch(columns, names=["key", "groups", "body", "subtrees"])


def _extract_main_text(
    html: str, templates: Iterable[dict[int, bool]]
) -> tuple[str, int]:
    page = Page(html)
    subtrees = page.subtrees()
    matches = [
        (subtree, template[subtree])
        for template in templates
        for subtree in subtrees
        if subtree in template
    ]
    # If a page's groups disagree on a subtree's in_prose flag, sorting makes True take precedence.
    return page.main_text(dict(sorted(matches)))
