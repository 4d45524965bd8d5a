"""Main-text extraction from web pages, using the site style tree of Yi, Liu and Li (2003).

The pages of a host are merged into one tree, whose nodes are paths of layout elements. A node with
the same structure and text on all its pages is template; one that varies is content. Variation is
measured by two base-``m`` entropies over the node's ``m`` pages:

- presentation: the entropy of its styles, which are the sequences of its children;
- content: one minus the mean entropy of its text blocks, each over the pages that contain it.

Text blocks are the leaves and have their own entropy, so a notice repeated on every page is removed
even from within an article. Entropy cannot detect boilerplate that differs on every page, such as
comments and rotating ads. Markup priors lower its importance, unless the entropies contradict them.

The tree is never collected on one machine. It is a table of nodes aggregated by Spark, so a host
may have any number of pages.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.llm.arrays import split_batches_by_bytes
from windtally.llm.columns import sanitize_text
from windtally.llm.page_outline import HEADER, HIDDEN, Outline
from windtally.runtime.scratch import broadcast_if_small, materialize

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_MAX_HTML_BYTES = 1 << 20

# Fraction of a subtree's importance that comes from its descendants rather than its own styles.
_ATTENUATION = 0.9
# Importance of a node that never varies, so that a site of identical pages keeps its article.
_BASE_IMPORTANCE = 0.3
# Importance multipliers for boilerplate and link lists, text outside an article, and text in one.
_FURNITURE_PRIOR = 0.1
_BESIDE_ARTICLE_PRIOR = 0.75
_ARTICLE_PRIOR = 1.6

# A block with this entropy is on nearly all pages of its node. Too few pages make that unreliable.
_TEMPLATE_ENTROPY, _MIN_PAGES = 0.95, 5
# Varying text above this many characters per page is too long to be an ad or teaser.
_MIN_ARTICLE_CHARS = 300

_FEATURES_SCHEMA = (
    "layout long, nodes array<struct<node:long,parent:int,mark:int,in_article:boolean,"
    "has_heading:boolean,has_headline:boolean,is_menu:boolean,has_text:boolean>>,"
    " features array<struct<node:long,is_style:boolean,feature:long,n_chars:long>>"
)
_BLOCKS_SCHEMA = (
    "page_id long, url string, layout long,"
    " blocks array<struct<element:int,feature:long,is_heading:boolean,text:string>>"
)


def extract_main_text(
    pages: DataFrame, *, min_importance: float = 0.8, markup_priors: bool = True
) -> DataFrame:
    """Extract the main text from ``pages``, which has columns ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row. A subtree is pruned
    if nothing in it reaches ``min_importance`` times the page's highest text importance. A
    paragraph at the same position on nearly all of five or more pages is also removed, unless the
    page has no other. The remaining text is joined with single spaces, in document order.

    ``markup_priors`` lowers importance where the markup indicates navigation, ads, comments or
    similar boilerplate, and raises it inside an article. For single-page hosts it is the only
    signal. Boilerplate markup is ignored if the entropies show that the subtree contains the main
    content or its title.

    Null, empty and textless pages produce an empty string; long or deeply nested pages are parsed
    in full. Pages without a host are treated as one site. Every row is returned and contributes to
    the tree, including duplicates and rows with null ids. Empty input produces empty output, and
    other columns are ignored.
    """
    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        host.alias("host"),
        sanitize_text("html").alias("html"),
    )
    # Parsing the pages twice is cheaper than materializing their text between passes.
    features_df = materialize(
        _map_rows(pages, _extract_page_features, _FEATURES_SCHEMA, "html")
    )
    layouts_df = materialize(
        _classify_layouts(features_df, min_importance, markup_priors)
    )
    blocks_df = _map_rows(pages, _extract_text_blocks, _BLOCKS_SCHEMA, "html")
    important_blocks = F.filter("blocks", lambda block: F.col("kept")[block["element"]])
    content_blocks = F.filter(
        important_blocks,
        lambda block: block["is_heading"]
        | ~F.array_contains("template", block["feature"]),
    )
    selected_blocks = F.when(
        F.array_contains(content_blocks["is_heading"], False), content_blocks
    ).otherwise(important_blocks)
    texts_df = blocks_df.join(broadcast_if_small(layouts_df), "layout").select(
        "page_id", "url", F.array_join(selected_blocks["text"], " ").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def _build_style_trees(feature_counts_df: DataFrame) -> DataFrame:
    """Compute ``pages``, ``presentation``, ``content`` and ``n_chars`` for each style tree node."""
    pages = F.col("pages")
    n_chars = F.col("n_chars")
    is_style = F.col("is_style")
    totals_df = feature_counts_df.groupBy("node").agg(
        F.sum(F.when(is_style, pages)).alias("pages"),
        F.sum(F.when(is_style, pages * F.log(pages))).alias("style_sameness"),
        F.sum(n_chars * F.log(pages)).alias("text_sameness"),
        F.sum(n_chars).alias("n_chars"),
    )

    def compute_diversity(similarity_col: str, weight):
        """Return a diversity score from 0 to 1. Single-page nodes have no entropy and score 1."""
        return 1 - F.coalesce(
            F.try_divide(similarity_col, weight * F.log(pages)), F.lit(0)
        )

    return totals_df.select(
        "node",
        "pages",
        compute_diversity("style_sameness", pages).alias("presentation"),
        compute_diversity("text_sameness", n_chars).alias("content"),
        "n_chars",
    )


def _find_template_blocks(
    feature_counts_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Collect the blocks found on nearly all pages of each node (about one page's worth)."""
    repeated_df = feature_counts_df.where(
        ~F.col("is_style") & (F.col("pages") >= _MIN_PAGES)
    )
    joined_df = repeated_df.join(
        nodes_df.select("node", F.col("pages").alias("node_pages")), "node"
    )
    template_df = joined_df.where(
        F.log("pages") >= _TEMPLATE_ENTROPY * F.log("node_pages")
    )
    return template_df.groupBy("node").agg(F.collect_list("feature").alias("template"))


def _classify_layouts(
    features_df: DataFrame, min_importance: float, markup_priors: bool
) -> DataFrame:
    """Compute the ``kept`` element mask and ``template`` blocks once per host and ``layout``."""
    grouped_features = features_df.select(F.inline("features")).groupBy(
        "node", "is_style", "feature"
    )
    feature_counts_df = materialize(
        grouped_features.agg(
            F.count("*").alias("pages"), F.sum("n_chars").alias("n_chars")
        )
    )
    nodes_df = materialize(_build_style_trees(feature_counts_df))
    nodes_df = nodes_df.join(
        _find_template_blocks(feature_counts_df, nodes_df), "node", "left"
    )

    layouts_df = features_df.select("layout", "nodes").dropDuplicates(["layout"])
    elements_df = layouts_df.select("layout", F.posexplode("nodes")).select(
        "layout", "pos", "col.*"
    )
    scored_df = elements_df.join(nodes_df, "node")
    fields = scored_df.drop("node", "layout").columns
    trees_df = scored_df.groupBy("layout").agg(
        F.sort_array(F.collect_list(F.struct(*fields)))
    )

    def classify_layout(layout: int, nodes: list[dict]) -> tuple:
        priors = _compute_markup_priors(nodes) if markup_priors else [1.0] * len(nodes)
        template = [block for node in nodes for block in node["template"] or ()]
        return layout, _prune(nodes, priors, min_importance), template

    return _map_rows(
        trees_df,
        classify_layout,
        "layout long, kept array<boolean>, template array<long>",
    )


def _prune(
    nodes: Sequence[dict], priors: Sequence[float], min_importance: float
) -> list[bool]:
    """Return whether to keep each element's own text. Parents must precede their children."""

    def compute_importance(index: int, diversity: float) -> float:
        return min(
            priors[index] * (_BASE_IMPORTANCE + (1 - _BASE_IMPORTANCE) * diversity), 1
        )

    text_scores = [
        compute_importance(index, node["content"]) * node["has_text"]
        for index, node in enumerate(nodes)
    ]
    threshold = min_importance * max(*text_scores, _BASE_IMPORTANCE)
    chars = [node["n_chars"] * node["has_text"] for node in nodes]
    weighted_chars = [size * node["content"] for size, node in zip(chars, nodes)]
    parents = {node["parent"] for node in nodes}
    max_scores = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        composite = weighted_chars[index] / chars[index] if chars[index] else 0.0
        if index in parents:
            composite = (
                _ATTENUATION * composite + (1 - _ATTENUATION) * node["presentation"]
            )
        max_scores[index] = max(
            max_scores[index], compute_importance(index, composite), text_scores[index]
        )
        if (parent := node["parent"]) >= 0:
            chars[parent] += chars[index]
            weighted_chars[parent] += chars[index] * composite
            max_scores[parent] = max(max_scores[parent], max_scores[index])
    # An element with an important child keeps its own text only if that text also varies.
    return [
        max_score >= threshold and score >= threshold * _ATTENUATION
        for max_score, score in zip(max_scores, text_scores)
    ]


def _map_rows(
    df: DataFrame, row_func, schema: str, large_column: str | None = None
) -> DataFrame:
    """Map each row's values to a result tuple with ``row_func``, in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if large_column:
            batches = split_batches_by_bytes(batches, _MAX_HTML_BYTES, large_column)
        for batch in filter(len, batches):
            results = map(row_func, *(column.to_pylist() for column in batch.columns))
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _subtree_sums(nodes: Sequence[dict], values: Iterable[float]) -> list[float]:
    """Sum ``values`` over each element and its descendants."""
    sums = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        sums[nodes[index]["parent"]] += sums[index]
    return sums


def _flag_boilerplate(nodes: Sequence[dict]) -> list[bool]:
    """Flag elements in subtrees marked as boilerplate, unless the entropies override the markup."""
    chars, headings, headlines = (
        _subtree_sums(nodes, (node[name] for node in nodes))
        for name in ("n_chars", "has_heading", "has_headline")
    )
    # Give constant text a small weight so that sites of identical pages can still be classified.
    varying_chars = _subtree_sums(
        nodes,
        (
            node["n_chars"] * max(node["content"], 0.01) * (not node["is_menu"])
            for node in nodes
        ),
    )
    has_content_candidate = [
        node["n_chars"] > 0
        and (node["in_article"] or node["has_heading"] and node["content"] > 0.5)
        for node in nodes
    ]
    for index in range(len(nodes) - 1, 0, -1):
        has_content_candidate[nodes[index]["parent"]] |= (
            has_content_candidate[index] and not nodes[index]["mark"]
        )

    is_boilerplate = [False]
    has_other_candidate = [False]
    for index, node in enumerate(nodes[1:], start=1):
        parent = node["parent"]
        varying_ratio = varying_chars[index] / (varying_chars[0] or 1)
        has_other_candidate.append(
            has_other_candidate[parent] or has_content_candidate[parent]
        )
        is_long = (
            node["pages"] >= _MIN_PAGES
            and varying_chars[index] > _MIN_ARTICLE_CHARS * node["pages"]
        )
        is_prominent = headings[index] or is_long and varying_ratio > 0.8
        has_main_content = varying_ratio > 0.5 and (
            headlines[index] or is_prominent and not has_other_candidate[index]
        )
        is_varying = node["pages"] > 1 and 2 * varying_chars[index] > chars[index]
        has_title = node["mark"] == HEADER and headings[index] and is_varying
        is_excluded = (
            node["mark"] == HIDDEN
            or bool(node["mark"])
            and not (has_main_content or has_title)
        )
        is_boilerplate.append(is_boilerplate[parent] or is_excluded)
    return is_boilerplate


def _compute_markup_priors(nodes: Sequence[dict]) -> list[float]:
    """Return an importance multiplier for each element, based on the page's markup."""
    boilerplate_flags = _flag_boilerplate(nodes)
    content_nodes = [
        node
        for node, is_boilerplate in zip(nodes, boilerplate_flags)
        if node["has_text"] and not is_boilerplate
    ]
    # Teasers also use article markup, so require it to cover over a quarter of the text.
    article_chars = sum(node["n_chars"] for node in content_nodes if node["in_article"])
    has_article = 4 * article_chars > sum(node["n_chars"] for node in content_nodes)

    def get_prior(node: dict, is_boilerplate: bool) -> float:
        if is_boilerplate or node["is_menu"]:
            return _FURNITURE_PRIOR
        if node["in_article"]:
            return _ARTICLE_PRIOR
        return _BESIDE_ARTICLE_PRIOR if has_article else 1.0

    return list(map(get_prior, nodes, boilerplate_flags))


def _build_layout(host: str, outline: Outline) -> tuple[int, list[tuple]]:
    """Convert a page's elements to nodes of its host's tree; return the layout hash and nodes."""
    nodes = []
    for element in outline.elements:
        path_hash = (
            _hash(element.label, nodes[element.parent][0]) if nodes else _hash(host)
        )
        is_menu = (
            element.n_link_chars > 0.7 * element.n_chars and not element.has_headline
        )
        markup = (
            element.mark,
            element.in_article,
            element.has_heading,
            element.has_headline,
            is_menu,
        )
        nodes.append((path_hash, element.parent, *markup, element.n_chars > 0))
    return _hash(repr(nodes)), nodes


def _extract_page_features(_page_id: int, _url: str, host: str, html: str) -> tuple:
    outline = Outline(html)
    layout, nodes = _build_layout(host, outline)
    styles = [
        (node[0], True, _hash(",".join(element.children)), 0)
        for node, element in zip(nodes, outline.elements)
    ]
    distinct_blocks = {(nodes[index][0], text) for index, text in outline.blocks}
    return (
        layout,
        nodes,
        styles
        + [
            (node_id, False, _hash(text, node_id), len(text))
            for node_id, text in distinct_blocks
        ],
    )


def _extract_text_blocks(page_id: int, url: str, host: str, html: str) -> tuple:
    outline = Outline(html)
    layout, nodes = _build_layout(host, outline)
    blocks = [
        (index, _hash(text, nodes[index][0]), text in outline.headings, text)
        for index, text in outline.blocks
    ]
    return page_id, url, layout, blocks
