"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged so that branches with the same path become one node.
Anything that varies between pages is treated as content, and anything constant as site template.
Each node has two importance scores from 0 to 1, both entropies with its page count as the log base:

- *presentation*: the diversity of its styles, where a style is the sequence of its child branches;
- *content*: how rarely its text blocks recur on other pages.

Low-importance branches are then pruned from each page. Entropy cannot detect reader comments or
rotating ads, which differ on every page, and gives no signal for hosts with few pages. Markup is
therefore used too: branches marked as boilerplate (menus, ads, comments) are down-weighted.

Duplicate articles are not evidence of a template, so they are counted once. Because node importance
is averaged over pages, recurring blocks are also counted individually. This lets an article keep
its own blocks regardless of what other pages have at the same path.

The tree is built by aggregation and never held in memory per host, so it tolerates host skew.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from jamflow.functions.columns import named
from jamflow.llm.corpus import (
    join_results,
    document_key,
    text_or_empty,
    unique_column_name,
)
from jamflow.llm.dom import Page, parse_page
from jamflow.llm.tasks import rows_to_columns, compute_columns
from jamflow.operators.joins import salted_lookup
from jamflow.scratch import materialize
from jamflow.sources.tables import load_table, repartition_if_needed

# Broadcast the tree if it has at most this many nodes and recurring blocks. Otherwise, join it to
# the pages.
MAX_BROADCAST_NODES = 200_000

_STAT_COLUMNS = ("styles", "presentation", "content", "versions")

# Fallback stats for a node seen on too few pages: a single style and fully unique content.
_DEFAULT_STATS = (1, 0.0, 1.0, 1)


@dataclass(frozen=True)
class PruningOptions:
    """Options for pruning branches whose importance is below ``threshold``.

    A node's stats are used only if it appears on at least ``min_pages`` pages.

    ``attenuation`` raised to a branch's style count is the fraction of its importance that comes
    from its subtree. The rest comes from its presentation score, which can raise the importance but
    never lower it. ``furniture_weight`` scales the importance of branches marked as boilerplate,
    such as menus and ads. Set it to 1 to rely on entropy alone.
    """

    threshold: float = 0.75
    min_pages: int = 3
    attenuation: float = 0.9
    furniture_weight: float = 0.25

    def main_text(
        self, html: str, host: str | None, tree_stats: Mapping[int, Sequence]
    ) -> str:
        """Return a page's text after pruning, given the stats of its nodes and recurring blocks."""
        page = parse_page(html)
        node_ids = _compute_node_ids(page, host)
        node_stats = [tree_stats.get(node_id, _DEFAULT_STATS) for node_id in node_ids]
        block_counts = [
            tree_stats.get(_hash(text, node_ids[i]), (1,))[0] for i, text in page.blocks
        ]
        _, _, content_scores, version_counts = map(list, zip(*node_stats))
        core_idx = self._core(page, content_scores)
        article_mask = _flag_article_blocks(
            page, core_idx, block_counts, version_counts
        )
        article_roots = _find_enclosing_articles(page, core_idx)

        # The article may span this whole subtree, so score each branch in it at least as high as
        # its fraction of article-specific text.
        candidate_branches = self._within(
            page, article_roots[-1] if article_roots else 0, core_idx
        )
        article_chars = Counter()
        for idx, text in compress(page.blocks, article_mask):
            article_chars[idx] += len(text)
        for idx in candidate_branches.intersection(article_chars):
            content_scores[idx] = max(
                content_scores[idx], article_chars[idx] / page.branches[idx].chars
            )

        is_important = self._important(page, node_stats, content_scores, core_idx)
        article_branches = self._within(
            page, article_roots[0] if article_roots else core_idx, core_idx
        )
        return "\n\n".join(
            text
            for (idx, text), count, is_article_block in zip(
                page.blocks, block_counts, article_mask
            )
            if is_important[idx]
            or (
                idx in article_branches and (is_article_block or count < self.min_pages)
            )
        )

    def _important(
        self,
        page: Page,
        node_stats: Sequence[Sequence],
        content_scores: Sequence[float],
        core_idx: int,
    ) -> list[bool]:
        """Return a mask of the branches whose blocks are all kept."""
        composite = self._composite_importance(page, node_stats, content_scores)
        for idx in _path_to_root(page, core_idx):
            composite[idx] = 1.0
        retained = [True]
        for branch, importance in zip(page.branches[1:], composite[1:]):
            retained.append(retained[branch.parent] and importance >= self.threshold)
        return [
            retained[i] and (i == core_idx or score >= self.threshold)
            for i, score in enumerate(content_scores)
        ]

    def _composite_importance(
        self,
        page: Page,
        node_stats: Sequence[Sequence],
        content_scores: Sequence[float],
    ) -> list[float]:
        """Compute branch importance bottom-up, weighting direct text and children by length."""
        chars = page.subtree_chars()
        weighted = [
            branch.chars * score for branch, score in zip(page.branches, content_scores)
        ]
        composite = [1.0] * len(chars)
        for idx in range(len(chars) - 1, 0, -1):
            branch, (n_styles, presentation, *_) = page.branches[idx], node_stats[idx]
            subtree_weight = (
                self.attenuation ** n_styles if chars[idx] > branch.chars else 1.0
            )
            subtree_score = weighted[idx] / max(chars[idx], 1)
            # Use the subtree score as a floor: with few styles, presentation entropy falls as the
            # host grows, even if the text is unique.
            importance = max(
                subtree_score,
                (1 - subtree_weight) * presentation + subtree_weight * subtree_score,
            )
            composite[idx] = importance * (
                self.furniture_weight if branch.is_furniture else 1
            )
            # Don't propagate the boilerplate penalty, or an ad could get its parent pruned.
            weighted[branch.parent] += max(weighted[idx], composite[idx] * chars[idx])
        return composite

    def _core(self, page: Page, content_scores: Sequence[float]) -> int:
        """Return the index of the core branch: the one with most direct text, preferring articles.

        The core is never pruned. Otherwise, text that a host serves under several URLs would be
        classified as template.
        """
        weights = [1.0]
        for branch in page.branches[1:]:
            weight = weights[branch.parent]
            if branch.is_article or branch.is_furniture:
                weight = min(weight, 1.0) * (
                    4.0 if branch.is_article else self.furniture_weight
                )
            weights.append(weight)
        core_scores = [
            branch.chars * (score + 0.5) * weight if weight >= self.threshold else 0.0
            for branch, score, weight in zip(page.branches, content_scores, weights)
        ]
        return core_scores.index(max(core_scores))

    def _within(self, page: Page, root_idx: int, core_idx: int) -> set[int]:
        """Return a subtree's branch indices, skipping boilerplate unless it contains the core."""
        core_path = set(_path_to_root(page, core_idx))
        subtree = {root_idx}
        for idx, branch in enumerate(page.branches):
            is_prunable = branch.is_furniture and self.furniture_weight < self.threshold
            if branch.parent in subtree and (idx in core_path or not is_prunable):
                subtree.add(idx)
        return subtree

    def article_digest(self, page: Page) -> int:
        """Hash the marked article's text for deduplication, falling back to the whole page.

        Boilerplate is excluded. The article is used only if it holds more than half of the
        remaining text, since a shorter one could be just a teaser.
        """
        core_idx = self._core(page, [1.0] * len(page.branches))

        def get_subtree_text(root_idx: int) -> str:
            subtree = self._within(page, root_idx, core_idx)
            return "\n".join(text for idx, text in page.blocks if idx in subtree)

        article_roots = _find_enclosing_articles(page, core_idx)
        page_text = get_subtree_text(0)
        article_text = get_subtree_text(article_roots[0]) if article_roots else ""
        return _hash(
            article_text if 2 * len(article_text) > len(page_text) else page_text
        )


def build_site_style_tree(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build the style trees of all hosts, one row per ``node``. Pages without a host are skipped.

    Each row has the node's ``host`` and ``label``, its ``pages`` and ``styles`` counts, and its
    ``presentation`` and ``content`` importance. The input pages are not deduplicated.
    """
    outlines = _build_outlines(
        pages, PruningOptions(), id_col, url_col, html_col
    ).withColumn("pages", lit(1))
    return _merge(outlines, _count_blocks(outlines)).drop("versions")


def extract_main_text(
    pages: DataFrame,
    pruning: PruningOptions = PruningOptions(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the retained blocks in page order, separated by blank lines.

    Null or empty HTML gives an empty string. A page whose URL is null or has no host is pruned
    using only its markup. Duplicate rows count as additional copies of the same article.
    """
    outlines = _build_outlines(pages, pruning, id_col, url_col, html_col)
    tree_stats = _compute_tree_stats(outlines, pruning.min_pages)
    input_cols = [text_or_empty(html_col), _extract_host(url_col)]
    if tree_stats.count() <= MAX_BROADCAST_NODES:
        stats_by_key = dict(tree_stats.drop("n").collect())
        return compute_columns(
            pages,
            input_cols,
            lambda *columns: [
                [
                    pruning.main_text(html, host, stats_by_key)
                    for html, host in zip(*columns)
                ]
            ],
            "text string",
        )
    stats_col = unique_column_name(pages, "nodes")
    keys = explode(array_append(map_keys("blocks"), col("node"))).alias("key")
    page_stats = salted_lookup(
        outlines.select("doc", keys), tree_stats, ["key"], counts=tree_stats
    ).dropna()
    page_stats = page_stats.groupBy("doc").agg(
        map_from_entries(collect_set(struct("key", "figures"))).alias(stats_col)
    )
    return compute_columns(
        join_results(pages, page_stats, id_col, html_col),
        [*input_cols, col(stats_col)],
        lambda *columns: [
            [
                pruning.main_text(*page, dict(stats or ()))
                for *page, stats in zip(*columns)
            ]
        ],
        "text string",
    ).drop(stats_col)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page, with site boilerplate removed."""
    extracted = extract_main_text(
        repartition_if_needed(load_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _extract_host(url_col: str) -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^]]*]|[^/?#:]+)"
    return nullif(lower(regexp_extract(named(url_col), pattern, 1)), lit(""))


def _build_outlines(
    pages: DataFrame, pruning: PruningOptions, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    """Build one narrow row per page and branch with text: its node ID, style and block hashes."""

    def parse_outline(html: str, host: str) -> tuple:
        page = parse_page(html)
        return pruning.article_digest(page), list(_iter_outline_rows(page, host))

    pages_with_host = pages.select(
        document_key(id_col, html_col).alias("doc"),
        _extract_host(url_col).alias("host"),
        text_or_empty(html_col).alias("html"),
    ).filter("host IS NOT NULL")
    outlines = compute_columns(
        pages_with_host,
        [col("html"), col("host")],
        lambda *columns: rows_to_columns(map(parse_outline, *columns), 2),
        "article long, "
        "outline array<struct<node: long, label: string, style: long, blocks: map<long, long>>>",
    )
    return materialize(
        outlines.select("doc", "host", "article", inline("outline")), "outlines"
    )


def _compute_tree_stats(outlines: DataFrame, min_pages: int) -> DataFrame:
    """Compute stats (``figures``) and a page count (``n``) per node or recurring block ``key``."""
    versions = _deduplicate_outlines(outlines)
    block_counts = materialize(_count_blocks(versions), "block-counts")
    node_stats = _merge(versions, block_counts).filter(col("pages") >= min_pages)
    node_stats = node_stats.select("node", array(*_STAT_COLUMNS), "pages")
    recurring_blocks = block_counts.filter("n > 1").selectExpr(
        "block", "array(double(n))", "pages"
    )
    return materialize(
        node_stats.union(recurring_blocks).toDF("key", "figures", "n"), "style-tree"
    )


def _deduplicate_outlines(outlines: DataFrame) -> DataFrame:
    """Deduplicate identical branches across copies of an article, counting them in ``pages``."""
    entries = sort_array(map_entries("blocks")).alias("blocks")
    versions = outlines.groupBy("node", "host", "label", "style", "article", entries)
    versions = versions.agg(F.count("*").alias("pages")).drop("article")
    return materialize(
        versions.withColumn("blocks", map_from_entries("blocks")), "versions"
    )


def _count_blocks(versions: DataFrame) -> DataFrame:
    """Count each block's versions (``n``), total characters across them (``w``) and ``pages``."""
    blocks = versions.select("node", "pages", explode("blocks").alias("block", "chars"))
    return blocks.groupBy("node", "block").agg(
        expr("count(*) AS n"), expr("sum(chars) AS w"), expr("sum(pages) AS pages")
    )


def _merge(versions: DataFrame, block_counts: DataFrame) -> DataFrame:
    style_stats = versions.groupBy("node", "host", "label", "style").agg(
        expr("count(*) AS n"), expr("sum(pages) AS pages")
    )
    style_stats = style_stats.groupBy("node", "host", "label").agg(
        expr("sum(pages) AS pages"),
        expr("sum(n) AS versions"),
        expr("count(*) AS styles"),
        expr("sum(n * ln(n)) / sum(n) AS style_reuse"),
    )
    block_counts = block_counts.groupBy("node").agg(
        expr("sum(w * ln(n)) / sum(w) AS block_reuse")
    )

    def entropy(reuse_col: str) -> Column:
        # Entropy is zero when multiple pages share a single version.
        fallback_expr = f"int(pages > 1 AND {reuse_col} IS NOT NULL)"
        return expr(
            f"1 - coalesce(try_divide({reuse_col}, ln(versions)), {fallback_expr})"
        )

    return style_stats.join(block_counts, "node", "left").select(
        "node",
        "host",
        "label",
        "pages",
        "versions",
        "styles",
        entropy("style_reuse").alias("presentation"),
        entropy("block_reuse").alias("content"),
    )


def _iter_outline_rows(page: Page, host: str) -> Iterator[tuple]:
    node_ids = _compute_node_ids(page, host)
    child_labels = defaultdict(list)
    block_lengths = defaultdict(dict)
    for branch in page.branches:
        child_labels[branch.parent].append(branch.label)
    for idx, text in page.blocks:
        block_lengths[idx][_hash(text, node_ids[idx])] = len(text)
    for idx, (node_id, chars) in enumerate(zip(node_ids, page.subtree_chars())):
        if chars:
            style = _hash("/".join(child_labels[idx]))
            yield node_id, page.branches[idx].label, style, block_lengths[idx]


def _compute_node_ids(page: Page, host: str | None) -> list[int]:
    """Hash each branch's parent ID, label and position among same-label siblings into a node ID."""
    node_ids = [_hash(host or "")]
    sibling_counts = Counter()
    for branch in page.branches[1:]:
        sibling_counts[path := f"{node_ids[branch.parent]}/{branch.label}"] += 1
        node_ids.append(_hash(f"{path}/{sibling_counts[path]}"))
    return node_ids


def _flag_article_blocks(
    page: Page, core_idx: int, block_counts: Sequence, version_counts: Sequence
) -> list[bool]:
    """Flag blocks that occur mainly in this article and its near-duplicates, not in most others.

    The tree counts near-duplicates separately, so their number is estimated as the length-weighted
    median of the core's block counts. Text that appears on most of the host's pages, with no
    alternative at the same path, is treated as template and not used as the estimate.
    """
    core_blocks = sorted(
        (count, len(text))
        for (i, text), count in zip(page.blocks, block_counts)
        if i == core_idx
    )
    n_copies, chars_seen = 1, 0
    for count, length in core_blocks:
        if (
            2 * chars_seen >= page.branches[core_idx].chars
            or count >= version_counts[core_idx] > version_counts[0] / 2
        ):
            break
        n_copies, chars_seen = count, chars_seen + length
    n_others = (
        version_counts[core_idx]
        if n_copies < version_counts[core_idx]
        else version_counts[0]
    ) - n_copies
    return [count - n_copies < min(n_copies, n_others / 2) for count in block_counts]


def _find_enclosing_articles(page: Page, branch_idx: int) -> list[int]:
    """Return the indices of the article branches that contain this branch, innermost first."""
    return [i for i in _path_to_root(page, branch_idx) if page.branches[i].is_article]


def _path_to_root(page: Page, branch_idx: int) -> Iterator[int]:
    while branch_idx >= 0:
        yield branch_idx
        branch_idx = page.branches[branch_idx].parent


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
