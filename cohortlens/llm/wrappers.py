"""Extract the main text of web pages using a wrapper induced from all pages of each host.

Every page is aligned with its host's most common DOM tree, which maps its nodes to the *slots* of
the site's template. Spark then counts the texts in each slot per host. Slots that repeat the same
few texts are template, and slots that vary are content. Menus, adverts and reader comments also
vary, so content is extracted only around the slot with the most varying text, excluding elements
that the markup identifies as boilerplate.

Wrapper induction shuffles only digests and counts; it never collects a host's pages in one task.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm import dom
from cohortlens.llm.buffers import split_batches
from cohortlens.llm.columns import unique_column_name, text_or_empty
from cohortlens.operators.joins import broadcast_if_small, join_lookup
from cohortlens.runtime.scratch import materialize

# Tags that mark a page's content, most specific first, and class names that indicate an article.
_LANDMARK_TAGS = ("article", "main")
_ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
_MAX_CACHED_MATCHES = 100_000
_EMPTY_OUTLINE: dom.Outline = ("", ())
_NODE_TEXT_TYPE = pa.struct(
    dict.fromkeys(["node", "digest", "chars", "linked"], pa.int64())
)
_PAGE_DESCRIPTION_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "outline": pa.string(),
        "page": pa.int64(),
        "texts": pa.list_(_NODE_TEXT_TYPE),
    }
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for detecting template slots. Pages with the same longest text count as one.

    A slot must have text on at least ``min_pages`` pages and ``min_coverage`` of the host's pages.
    It is then template if at most ``max_unique`` of its distinct texts occur on only one page, or
    if more than ``max_linked`` of its characters are link text.
    """

    min_pages: int = 3
    min_coverage: float = 0.3
    max_unique: float = 0.2
    max_linked: float = 0.8


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_col``, joining its blocks in order with single spaces.

    If ``wrappers`` is omitted, they are induced from ``pages``. Character references are decoded,
    and whitespace within a block is collapsed. Null and empty pages yield an empty string. Pages
    without a host or a wrapper fall back to markup heuristics. Duplicate rows get identical output
    and do not count as evidence of a template. An existing ``text_col`` is overwritten; all other
    columns are preserved.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages, url_col=url_col, html_col=html_col)
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    wrappers = materialize(wrappers)
    size_in_longs = (
        wrappers.agg(F.sum(length("seed") / 8 + size("template") + 8)).first()[0] or 0
    )
    wrappers = wrappers.select(
        col("host").alias(host_col),
        struct("seed", "template", "main_slot").alias(wrapper_col),
    )

    @arrow_udf("string")
    def extract_text(html_batch: pa.Array, wrapper_batch: pa.Array) -> pa.Array:
        aligner = TreeAligner()
        rows = zip(html_batch, wrapper_batch, strict=True)
        return pa.array(
            (_extract_page_text(h.as_py(), w.as_py(), aligner) for h, w in rows),
            pa.string(),
        )

    with_host = pages.withColumn(host_col, _extract_host(url_col))
    joined = join_lookup(
        with_host, broadcast_if_small(wrappers, size_in_longs), [host_col]
    )
    text = extract_text(text_or_empty(html_col), wrapper_col)
    return joined.withColumn(text_col, text).drop(host_col, wrapper_col)


def induce_wrappers(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the ``seed`` tree for alignment, ``template`` slots and ``main_slot`` per ``host``."""
    with_host = pages.select(
        _extract_host(url_col).alias("host"), text_or_empty(html_col).alias("html")
    )
    with_host = with_host.where("host IS NOT NULL")
    descriptions = materialize(
        with_host.mapInArrow(
            _describe_pages, from_arrow_schema(_PAGE_DESCRIPTION_SCHEMA)
        )
    )
    outline_counts = descriptions.groupBy("host", "outline").count().groupBy("host")
    seeds = materialize(
        outline_counts.agg(F.max(struct("count", "outline"))["outline"].alias("seed"))
    )

    @arrow_udf("array<long>")
    def assign_slots(outlines: pa.Array, seeds: pa.Array) -> pa.Array:
        aligner = TreeAligner()
        rows = zip(outlines.to_pylist(), seeds.to_pylist(), strict=True)
        slots = (aligner.slots(aligner.tree(outline), seed) for outline, seed in rows)
        return pa.array(slots, pa.list_(pa.int64()))

    aligned = join_lookup(descriptions, seeds, ["host"]).withColumn(
        "slots", assign_slots("outline", "seed")
    )
    node_texts = aligned.select("host", "page", "slots", inline("texts"))
    text_stats = node_texts.groupBy(
        "host", expr("slots[int(node)]").alias("slot"), "digest"
    ).agg(
        count_distinct("page").alias("pages"),
        *(F.max(n).alias(n) for n in ("chars", "linked")),
    )
    slot_stats = text_stats.groupBy("host", "slot").agg(
        avg((col("pages") == 1).cast("int")).alias("unique"),
        *(F.sum(name).alias(name) for name in ("pages", "chars", "linked")),
    )
    page_counts = descriptions.groupBy("host").agg(
        count_distinct("page").alias("host_pages")
    )

    required_pages = greatest(
        lit(thresholds.min_pages), thresholds.min_coverage * col("host_pages")
    )
    is_repetitive = col("unique") <= thresholds.max_unique
    is_link_heavy = col("linked") > thresholds.max_linked * col("chars")
    is_template = (col("pages") >= required_pages) & (is_repetitive | is_link_heavy)
    slot_priority = struct(~is_template, col("chars") - col("linked"), "slot")
    rules = join_lookup(slot_stats, page_counts, ["host"]).groupBy("host")
    rules = rules.agg(
        sort_array(collect_list(when(is_template, col("slot")))).alias("template"),
        F.max(slot_priority)["slot"].alias("main_slot"),
    )
    return seeds.join(rules, "host")


class TreeAligner:
    """Maps DOM nodes to template slots, caching parsed trees and their alignments."""

    def __init__(self):
        self._trees = {}
        self._matches = {}
        self._slots = {}

    def tree(self, outline: str) -> dom.Outline:
        """Parse an outline from JSON, caching the result."""
        if outline not in self._trees:
            self._trees[outline] = _as_tuples(json.loads(outline))
        return self._trees[outline]

    def slots(self, tree: dom.Outline, seed: str) -> list[int]:
        """Return the slot of each node, in document order.

        A matched node takes the slot of its seed node. An unmatched node's slot is derived from
        its parent's slot and its own label, so equivalent nodes on other pages share it.
        """
        if len(self._matches) > _MAX_CACHED_MATCHES:
            self._matches.clear()
        if (tree, seed) not in self._slots:
            self._slots[tree, seed] = list(self._walk(tree, self.tree(seed), 0))
        return self._slots[tree, seed]

    def _walk(
        self, tree: dom.Outline, seed_tree: dom.Outline, slot: int
    ) -> Iterator[int]:
        yield slot
        alignment = dom.match_children(tree, seed_tree, self._matches)[1]
        for index, child in enumerate(tree[1]):
            match = (
                seed_tree[1][alignment[index]] if index in alignment else _EMPTY_OUTLINE
            )
            yield from self._walk(
                child, match, _hash_text(f"{slot}/{alignment.get(index, child[0])}")
            )


def _extract_host(url_col: str) -> Column:
    host = regexp_extract(
        text_or_empty(url_col), r"^\s*(?:\w+:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _as_tuples(outline: list) -> dom.Outline:
    return outline[0], tuple(map(_as_tuples, outline[1]))


def _preorder_nodes(node: dom.Node) -> list[dom.Node]:
    return [
        node,
        *(
            descendant
            for child in node.children
            for descendant in _preorder_nodes(child)
        ),
    ]


def _path_to_root(node: dom.Node | None) -> list[dom.Node]:
    return [node, *_path_to_root(node.parent)] if node else []


def _find_content_candidates(
    nodes: list[dom.Node], blocks: list[dom.TextBlock]
) -> tuple[set[dom.Node], bool]:
    """Return the candidate content nodes based on markup, and whether a landmark encloses them."""
    char_counts = defaultdict(int)
    contains_h1_or_main = set()
    for block in blocks:
        char_counts[block.node] += len(block.text)
    for node in reversed(nodes[1:]):
        char_counts[node.parent] += char_counts[node]
        if node.tag in ("h1", "main") or node in contains_h1_or_main:
            contains_h1_or_main.update((node, node.parent))

    landmarks = {nodes[0]: ""}
    for node in (node for node in nodes[1:] if node.parent in landmarks):
        parent_landmark = landmarks[node.parent]
        markers = node.furniture_marks()
        # An article's header holds its title, and some sites wrap all content in a boilerplate tag.
        has_article_class = not _ARTICLE_NAMES.isdisjoint(node.label.split())
        is_article_header = (parent_landmark or has_article_class) and markers == {
            "header"
        }
        has_most_text = (
            2 * char_counts[node] > char_counts[nodes[0]] and node.tag != "header"
        )
        if (
            not markers
            or node in contains_h1_or_main
            and (is_article_header or has_most_text or node.tag in _LANDMARK_TAGS)
        ):
            starts_landmark = (
                node.tag in _LANDMARK_TAGS and parent_landmark != "article"
            )
            landmarks[node] = node.tag if starts_landmark else parent_landmark
    for tag in _LANDMARK_TAGS:
        candidates = {node for node, landmark in landmarks.items() if landmark == tag}
        if any(block.node in candidates for block in blocks):
            return candidates, True
    return set(landmarks), False


def _describe_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's outline and a text digest for each of its candidate content nodes."""
    for batch in split_batches(batches, "html"):
        rows = []
        for host, html in zip(
            batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
        ):
            root, blocks = dom.parse(html)
            nodes, blocks_by_node = _preorder_nodes(root), defaultdict(list)
            candidates, _ = _find_content_candidates(nodes, blocks)
            for block in blocks:
                blocks_by_node[block.node].append(block)
            texts = [
                {
                    "node": index,
                    "digest": _hash_text(
                        " ".join(block.text for block in blocks_by_node[node])
                    ),
                    "chars": sum(len(block.text) for block in blocks_by_node[node]),
                    "linked": sum(block.link_chars for block in blocks_by_node[node]),
                }
                for index, node in enumerate(nodes)
                if node in candidates and node in blocks_by_node
            ]
            if texts:
                page_digest = max(
                    texts, key=lambda text: text["chars"] - text["linked"]
                )["digest"]
                outline = json.dumps(root.outline(), separators=(",", ":"))
                rows.append(
                    {
                        "host": host,
                        "outline": outline,
                        "page": page_digest,
                        "texts": texts,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _PAGE_DESCRIPTION_SCHEMA)


def _extract_page_text(html: str, wrapper: dict | None, aligner: TreeAligner) -> str:
    root, blocks = dom.parse(html)
    nodes = _preorder_nodes(root)
    content, has_landmark = _find_content_candidates(nodes, blocks)
    main_node = None
    if wrapper:
        slots = dict(
            zip(nodes, aligner.slots(root.outline(), wrapper["seed"]), strict=True)
        )
        template_slots = set(wrapper["template"]) - {wrapper["main_slot"]}
        # Revisions of one article share their title, which does not make it part of the template.
        content = {
            n
            for n in content
            if slots[n] not in template_slots or has_landmark and n.tag == "h1"
        }
        main_node = next(
            (n for n in nodes if slots[n] == wrapper["main_slot"] and n in content),
            None,
        )
    blocks = [block for block in blocks if block.node in content]
    if not has_landmark and main_node:
        title_node = next(
            (block.node for block in blocks if block.node.tag == "h1"), main_node
        )
        container = main_node.parent if main_node.tag == "p" else main_node
        common_ancestor = next(
            node
            for node in _path_to_root(container)
            if node in _path_to_root(title_node)
        )
        blocks = [
            block for block in blocks if common_ancestor in _path_to_root(block.node)
        ]
    elif not has_landmark:
        blocks = [block for block in blocks if 2 * block.link_chars <= len(block.text)]
    return " ".join(block.text for block in blocks)
