"""Extract the main text of pages with a site style tree.

The pages of a host are merged into one tree by grouping on node paths. A node whose layout and text
vary from page to page has high entropy and is important; one that repeats is boilerplate (Yi, Liu
and Li, "Eliminating noisy information in web pages for data mining", 2003). Entropy cannot separate
comments and rotating ads from the article, and gives no signal for a single-page host, so markup
hints and page structure are used as well.
"""

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    regexp_extract,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ludomart.llm.columns import null_to_empty
from ludomart.llm.lookups import broadcast_if_small
from ludomart.llm.page_outline import (
    SUBHEADINGS,
    TextBlock,
    Node,
    PageOutline,
    NodeRole,
    stable_hash,
)
from ludomart.llm.tasks import Batches, map_batches, slice_batches
from ludomart.session import materialize, materialize_with_cleanup

NOISE_RATIO = 0.5
BROADCAST_NODES = 250_000

_ATTENUATION = 0.9
_LINK_LIST_SHARE = 0.7
_CONTENT_BONUS, _HEADLINE_BONUS = 3, 3
_LEAD_LINES = 4
_PROSE_TAGS = frozenset("blockquote dd dl figure li ol p pre ul".split())
_SLICE_BYTES = 1 << 21
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_DIGITS_RE = re.compile("[0-9]+")


class SiteNode(NamedTuple):
    """A node's layout and text importance scores (0 to 1) and its mean character count."""

    presentation: float
    content: float
    chars: float


class SiteTree(NamedTuple):
    """A site's nodes by key, and the importance threshold below which a subtree is noise."""

    nodes: dict[int, SiteNode] = {}
    threshold: float = 0.0


def _subtree_sums(nodes: list[Node], node_values: Counter) -> Counter:
    """Sum the values over each node's subtree, including the node itself."""
    totals = node_values.copy()
    for node in reversed(nodes[1:]):
        if subtotal := totals.get(node):
            totals[node.parent] += subtotal
    return totals


def _prune_subtrees(nodes: list[Node], roots: set[Node]) -> list[Node]:
    """Return the nodes that remain after removing the subtrees at `roots`."""
    pruned = set(roots)
    pruned.update(node for node in nodes if node.parent in pruned)
    return [node for node in nodes if node not in pruned]


def _filter_blocks_by_nodes(
    blocks: list[TextBlock], nodes: list[Node]
) -> list[TextBlock]:
    node_set = set(nodes)
    return [block for block in blocks if block.node in node_set]


def _count_chars_by_node(blocks: list[TextBlock], links: bool) -> Counter:
    """Count the characters directly in each node, including link text only if `links` is true."""
    chars = Counter()
    for block in blocks:
        chars[block.node] += len(block.text) - (0 if links else block.link_chars)
    return chars


def _count_headlines(nodes: list[Node], blocks: list[TextBlock]) -> Counter:
    return _subtree_sums(
        nodes, Counter(block.node for block in blocks if block.is_headline)
    )


def _find_prose_containers(
    nodes: list[Node], blocks: list[TextBlock]
) -> dict[Node, Node]:
    """Map each node to its prose container. A single-block subtree is a paragraph of its parent."""
    block_counts = _subtree_sums(nodes, Counter(block.node for block in blocks))
    containers = {}
    for node in nodes:
        is_paragraph = block_counts[node] == 1 and node.parent and node.parent.parent
        is_paragraph = is_paragraph and node.role not in (
            NodeRole.ARTICLE,
            NodeRole.MAIN,
        )
        containers[node] = containers[node.parent] if is_paragraph else node
    return containers


def _strip_boilerplate(page: PageOutline) -> tuple[list[Node], list[TextBlock]]:
    """Return the page's nodes and blocks, excluding those its markup flags as boilerplate.

    Hints are ignored on nodes that wrap the main content, such as a form around the whole page.
    """
    prose_chars = _subtree_sums(
        page.nodes, _count_chars_by_node(page.blocks, links=False)
    )
    main_counts = _subtree_sums(
        page.nodes, Counter(node for node in page.nodes if node.role is NodeRole.MAIN)
    )
    content_counts = _subtree_sums(
        page.nodes, Counter(node for node in page.nodes if node.in_content)
    )
    headline_counts = _count_headlines(page.nodes, page.blocks)

    def is_boilerplate(node: Node) -> bool:
        if node.role is NodeRole.HEADER:
            return not (main_counts[node] or node.in_content and headline_counts[node])
        if node.role is NodeRole.SUSPECT:
            is_wrapper = (
                headline_counts[node]
                or node.tag == "form"
                and content_counts[node]
                and not node.in_content
            )
            return not (
                main_counts[node]
                or is_wrapper
                and 2 * prose_chars[node] > prose_chars[page.nodes[0]]
            )
        return node.role is NodeRole.FURNITURE and not main_counts[node]

    nodes = _prune_subtrees(page.nodes, set(filter(is_boilerplate, page.nodes)))
    return nodes, _filter_blocks_by_nodes(page.blocks, nodes)


def _page_features(html: str, site: int) -> list[tuple[int, int, int, int]]:
    """Return (site, node, feature, chars) for each layout (chars = 0) and distinct text block."""
    nodes, blocks = _strip_boilerplate(PageOutline(html, site))
    layouts = {node.key: stable_hash(" ".join(node.style), seed=1) for node in nodes}
    features = dict.fromkeys(layouts.items(), 0)
    for block in blocks:
        features[block.node.key, stable_hash(_DIGITS_RE.sub("0", block.text))] = len(
            block.text
        )
    return [(site, node, feature, chars) for (node, feature), chars in features.items()]


class _WeightedPage:
    """A page whose nodes are weighted by their importance in the site tree."""

    def __init__(self, page: PageOutline, site_tree: SiteTree):
        self.nodes, self.blocks = nodes, blocks = _strip_boilerplate(page)
        self.headlines = _count_headlines(nodes, blocks)
        self.holders = _find_prose_containers(nodes, blocks)
        chars = _count_chars_by_node(blocks, links=True)
        prose_chars = _count_chars_by_node(blocks, links=False)
        subtree_chars = _subtree_sums(nodes, chars)
        subtree_prose_chars = _subtree_sums(nodes, prose_chars)
        self.noisy_branches = set()
        self.noisy_texts = set()
        self.weights = Counter()
        weighted_chars = Counter()
        for node in reversed(nodes):
            stats = site_tree.nodes.get(node.key) or SiteNode(1.0, 1.0, chars[node])
            if stats.content < site_tree.threshold and not (
                node.in_content and self.headlines[node]
            ):
                self.noisy_texts.add(node)
            else:
                non_link_ratio = prose_chars[node] / chars[node] if chars[node] else 1
                self.weights[node] = (
                    stats.content * non_link_ratio * (chars[node] + 2 * stats.chars) / 3
                )
            if total := subtree_chars[node]:
                subtree_score = (
                    weighted_chars[node] + stats.content * chars[node]
                ) / total
                importance = (
                    1 - _ATTENUATION
                ) * stats.presentation + _ATTENUATION * subtree_score
                weighted_chars[node.parent] += subtree_score * total
                if (
                    importance < site_tree.threshold
                    or subtree_prose_chars[node] < (1 - _LINK_LIST_SHARE) * total
                ):
                    self.noisy_branches.add(node)

    def heaviest(self) -> Node:
        """Return the node with the highest prose score."""
        scores = self.weights.copy()
        for node, container in self.holders.items():
            if container is not node:
                scores[container] += self.weights[node]

        def score(node: Node) -> float:
            bonus = _CONTENT_BONUS**node.in_content * _HEADLINE_BONUS ** bool(
                self.headlines[node]
            )
            return bonus * scores[node]

        return max(reversed(self.nodes), key=score)

    def _under_heading(self, top_node: Node) -> Node:
        """Return the nearest container at or above `top_node` with its own important heading."""
        headings = (
            block.node for block in self.blocks if block.tag in ("h1", *SUBHEADINGS)
        )
        heading_containers = {
            self.holders[node] for node in headings if self.weights[node]
        }
        return next(
            (
                node
                for node in _path_to_root(top_node)[:-1]
                if node in heading_containers
            ),
            top_node,
        )

    def main_branch(self, top_node: Node) -> Node:
        """Return the article enclosing `top_node`, or else expand it to the surrounding prose."""
        for node in _path_to_root(top_node):
            if node.role is NodeRole.ARTICLE:
                return node
        subtree_weights = _subtree_sums(self.nodes, self.weights)
        noise_counts = _subtree_sums(self.nodes, Counter(self.noisy_branches))
        label_counts = Counter(
            (node.parent, node.label) for node in self.nodes if subtree_weights[node]
        )
        node = top_node if self.headlines[top_node] else self._under_heading(top_node)
        while (parent := node.parent) and node.role is not NodeRole.MAIN:
            is_fragment = parent.parent and not self.headlines[node]
            is_parent_clean = parent.in_content or not noise_counts[parent]
            # Generic containers match by chance, so they are sections only with no boilerplate nearby.
            has_specific_label = node.label not in ("div", "td", "tr")
            could_be_section = (
                has_specific_label
                or node.label == "div"
                and is_fragment
                and is_parent_clean
            )
            is_section = could_be_section and label_counts[parent, node.label] > 1
            if not (
                is_section
                or is_fragment
                and self.weights[parent]
                or node.tag in _PROSE_TAGS
            ):
                break
            node = parent
        return node

    def captioned_boxes(self) -> set[Node]:
        """Return containers whose heading repeats across pages, even if their text varies."""
        return {node.parent for node in self.noisy_texts if node.tag in SUBHEADINGS}

    def threads(self, top_node: Node) -> set[Node]:
        """Return likely comment threads: nested containers after the last block of `top_node`."""
        block_indices = [
            i
            for i, block in enumerate(self.blocks)
            if self.holders[block.node] is top_node
        ]
        end = block_indices[-1] + 1 if block_indices else len(self.blocks)
        preceding_counts = _subtree_sums(
            self.nodes, Counter(block.node for block in self.blocks[:end])
        )
        chars = _subtree_sums(
            self.nodes, _count_chars_by_node(self.blocks[end:], links=True)
        )
        nested_chars = Counter()
        for node, count in chars.items():
            if node.tag in ("div", "article") and not preceding_counts[node.parent]:
                nested_chars[node.parent] += count
        section_labels = {node.label for node in _path_to_root(top_node)} - {"div"}
        return {
            n
            for n, count in nested_chars.items()
            if 2 * count > chars[n] and n.label not in section_labels
        }


def _path_to_root(node: Node | None) -> list[Node]:
    """Return a node followed by its ancestors."""
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def extract_page_text(
    html: str, root_key: int = 0, site_tree: SiteTree = SiteTree()
) -> str:
    """Prune a page's noisy subtrees and return its main text, starting at the headline."""
    page = _WeightedPage(PageOutline(html, root_key), site_tree)
    top_node = page.heaviest()
    noise_roots = page.noisy_branches | page.captioned_boxes() | page.threads(top_node)
    content_nodes = _prune_subtrees(
        page.nodes, noise_roots.difference(_path_to_root(top_node))
    )
    blocks = _filter_blocks_by_nodes(
        page.blocks, [node for node in content_nodes if node not in page.noisy_texts]
    )
    non_main_nodes = set(_prune_subtrees(page.nodes, {page.main_branch(top_node)}))
    main_indices = [
        i for i, block in enumerate(blocks) if block.node not in non_main_nodes
    ]
    if not main_indices:
        return ""
    start = main_indices[0]
    if not any(blocks[i].is_headline for i in main_indices):
        lookback = range(max(start - _LEAD_LINES, 0), start)
        start = max((i for i in lookback if blocks[i].is_headline), default=start)
    return " ".join(block.text for block in blocks[start : main_indices[-1] + 1])


def _site_key(url: str) -> Column:
    """Return a non-negative hash of the host, or null if none. It is also the root node's key."""
    host = lower(regexp_extract(url, _HOST_PATTERN, 1))
    return when(host != "", shiftrightunsigned(xxhash64(host), 1)).alias("site")


def _with_page_keys(
    pages: DataFrame, url: str, html: str, *carried: Column
) -> DataFrame:
    """Select the `carried` columns, `site`, `page` (a hash of the HTML) and `html`."""
    page_key = xxhash64(null_to_empty(html)).alias("page")
    return pages.select(
        *carried, _site_key(url), page_key, null_to_empty(html).alias("html")
    )


def _extract_features(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Compute `_page_features` for every `page` that has a host."""
    columns = ["page", "site", "node", "feature", "chars"]

    def extract_batch_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            rows = [
                (row["page"], *feature)
                for row in batch.to_pylist()
                for feature in _page_features(row["html"], row["site"])
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), columns)

    pages_with_host = _with_page_keys(pages, url, html).where("site IS NOT NULL")
    return map_batches(
        pages_with_host,
        extract_batch_features,
        ", ".join(f"{name} long" for name in columns),
    )


def _aggregate_features(features: DataFrame) -> DataFrame:
    frequency = col("seen")
    size = col("size")
    is_layout = col("size") == 0
    n_pages = F.sum(when(is_layout, frequency))
    layout_similarity = try_divide(
        F.sum(when(is_layout, frequency * log(frequency))), n_pages * log(n_pages)
    )
    # Add one to the log base so that two matching pages are not conclusive evidence of boilerplate.
    text_entropy = try_divide(
        F.sum(size * log(frequency)), F.sum(size) * log(n_pages + 1)
    )
    return (
        features.groupBy("site", "node", "feature")
        .agg(F.count("*").alias("seen"), F.sum("chars").alias("size"))
        .groupBy("site", "node")
        .agg(
            n_pages.alias("pages"),
            F.round(1 - layout_similarity, 6).alias("presentation"),
            F.round(1 - coalesce(text_entropy, lit(0)), 6).alias("content"),
            (F.sum(size) / n_pages).alias("chars"),
        )
        .where("pages > 1")
    )


def build_site_nodes(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Compute importance scores for each `site` and `node` that appears on two or more `pages`.

    `presentation` is the entropy of the node's layouts. `content` is one minus the
    character-weighted mean entropy of its text blocks across pages, with numbers masked. Both
    aggregations combine map-side before the shuffle, and no grouping key is as coarse as a host.
    """
    return _aggregate_features(_extract_features(pages, url, html))


def build_site_trees(nodes: DataFrame, noise_ratio: float = NOISE_RATIO) -> DataFrame:
    """Add the site's noise `threshold` to each row from `build_site_nodes`.

    The threshold is `noise_ratio` times the importance of the node with the most varying text, so
    a site made up of duplicates of one page still keeps its article.
    """
    nodes = materialize(nodes)
    varying_chars = col("chars") * col("pages") * col("content")
    reference_importance = F.max(struct(varying_chars, "content"))["content"]
    thresholds = nodes.groupBy("site").agg(
        (noise_ratio * reference_importance).alias("threshold")
    )
    return nodes.join(broadcast_if_small(thresholds), "site")


def _build_page_trees(
    pages: DataFrame, trees: DataFrame | None, url: str, html: str
) -> DataFrame:
    """Collect the `threshold` and the matching site tree `nodes` for each `site` and `page`.

    Pages with the same hash share one row that holds the union of their nodes.
    """
    features = materialize(_extract_features(pages, url, html))
    trees = build_site_trees(_aggregate_features(features)) if trees is None else trees
    return (
        features.where("chars = 0")
        .select("site", "page", "node")
        .join(broadcast_if_small(trees), ["site", "node"])
        .groupBy("site", "page")
        .agg(
            collect_set(struct("node", *SiteNode._fields)).alias("nodes"),
            F.max("threshold").alias("threshold"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the key, `url` and main `text` of every input row, including duplicates.

    `trees` may be saved output of `build_site_trees`; by default it is built from `pages`.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. A page that is null or has no main text yields an empty string. Pages are never
    truncated by length or depth. A page without a host is scored on its markup alone. Ties between
    subtrees go to the later one.

    Each page is joined only to its own nodes, so row size does not grow with the site tree. Both
    lookup tables are broadcast only if their measured size allows it. Otherwise they use a shuffle
    join, where adaptive query execution handles skew from a hot node or a heavily duplicated page.
    """
    page_trees = materialize_with_cleanup(
        lambda: _build_page_trees(pages, trees, url, html)
    )
    # Repeated arrays compress to almost nothing, so count elements instead of using the stored size.
    can_broadcast = page_trees.select(explode("nodes.node")).count() <= BROADCAST_NODES
    keyed_pages = _with_page_keys(
        pages, url, html, col(key).alias("key"), col(url).alias("url")
    )
    joined = keyed_pages.join(
        page_trees.hint("broadcast" if can_broadcast else "merge"),
        ["site", "page"],
        "left",
    )

    def extract_row_text(row: dict) -> str:
        nodes = {node.pop("node"): SiteNode(**node) for node in row["nodes"] or []}
        return extract_page_text(
            row["html"], row["site"] or 0, SiteTree(nodes, row["threshold"] or 0.0)
        )

    def extract_batch_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            inputs = batch.select(["html", "site", "nodes", "threshold"])
            texts = pa.array([extract_row_text(row) for row in inputs.to_pylist()])
            yield batch.select(["key", "url"]).append_column("text", texts)

    schema = f"key {keyed_pages.dtypes[0][1]}, url string, text string"
    return map_batches(joined, extract_batch_texts, schema).withColumnRenamed(
        "key", key
    )
