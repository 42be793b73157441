"""Extract the main text of web pages using tag-path ratios.

Blocks with the same tag path have the same role in a page, and article paths have a lot of text and
punctuation per block (Wu et al.: Web news extraction via path ratios, 2013). Text length and
punctuation are aggregated per path, smoothed over the path tree so that headings and lists inherit
the features of nearby paragraphs, combined into one score, and compared with a threshold. Each page
is a single row, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallyflow.functions.text import empty_if_null
from tallyflow.llm.batches import split_batches, map_batches
from tallyflow.llm.html_blocks import HEADING_TAGS, TextBlock, Page, TagPath, parse_page

# A path's text length and punctuation count per block, followed by both per container.
Features = tuple[float, float, float, float]
# Maps each path to its region, in the same order as `Page.paths`.
Regions = dict[TagPath, TagPath]

_ZERO_FEATURES: Features = (0.0, 0.0, 0.0, 0.0)
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؛؟।]")
# Elements that belong to the text flow and do not define a page region.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt header hgroup li ol p pre ul".split()
)
# Score multipliers for paths outside the page's article or main element, or its headline's region.
_OUTSIDE_ARTICLE_WEIGHT = 0.02
_OUTSIDE_HEADLINE_WEIGHT = 0.15


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace the `html` column with `text`, the page's main content with one block per line.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments.
    Character references are decoded, and whitespace within a block is collapsed. A path is kept as
    content if its score is at least `threshold` times the highest path score on the page.

    Null pages, empty pages and pages without an article produce an empty string. Long pages are not
    truncated. All rows are preserved, including duplicates, and tied paths are kept or dropped
    together. An existing `text` column is overwritten; other columns pass through unchanged,
    including nulls. Empty input produces no rows.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = [
                extract_page_text(html, threshold) for html in batch["text"].to_pylist()
            ]
            column = pa.array(texts, batch["text"].type)
            yield batch.drop_columns("text").append_column("text", column)

    html = make_valid_utf8(empty_if_null("html"))
    raw_pages = pages.drop("text").withColumn("text", html).drop("html")
    return map_batches(raw_pages, extract, raw_pages.schema)


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    blocks = _get_non_boilerplate_blocks(page)
    regions = _assign_regions(page.paths)
    features, non_link_ratios = _compute_path_features(blocks, regions)
    smoothed = _smooth_features(regions, features, non_link_ratios)
    weights = _compute_path_weights(regions, features)
    scores = {
        path: weights[path] * math.prod(smoothed[path]) ** 0.25 for path in features
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n".join(
        block.text for block in blocks if scores[block.path] >= min_score > 0
    )


def _get_non_boilerplate_blocks(page: Page) -> list[TextBlock]:
    """Return the blocks that are not inside an element marked as boilerplate.

    The marker is ignored on wrappers that contain the headline and most of the text, because some
    sites wrap the whole page in a form or name the layout after its sidebar. Header content is
    dropped, except for headings in the header of an article or section.
    """
    char_counts = defaultdict(int)
    has_headline = defaultdict(bool)
    for block in page.blocks:
        char_counts[block.path] += len(block.text)
    for path in reversed(page.paths):
        char_counts[path.parent] += char_counts[path]
        has_headline[path.parent] |= has_headline[path] or path.tag in ("h1", "main")

    root = page.paths[0]
    boilerplate_paths = set()
    content_paths = set()
    header_paths = set()
    for path in page.paths:
        is_wrapper = has_headline[path] and 2 * char_counts[path] > char_counts[root]
        is_header = path.tag == "header" or (path.label.is_header and not is_wrapper)
        if path.parent in boilerplate_paths or (
            path.label.is_furniture and not is_wrapper
        ):
            boilerplate_paths.add(path)
        if path.parent in content_paths or _is_article(path) or path.tag == "section":
            content_paths.add(path)
        if path.parent in header_paths or is_header:
            header_paths.add(path)
    heading_paths = {
        path for path in header_paths & content_paths if path.tag in HEADING_TAGS
    }
    excluded_paths = boilerplate_paths | (header_paths - heading_paths)
    return [block for block in page.blocks if block.path not in excluded_paths]


def _is_article(path: TagPath) -> bool:
    return path.tag in ("article", "main")


def _compute_path_features(
    blocks: list[TextBlock], regions: Regions
) -> tuple[dict[TagPath, Features], dict[TagPath, float]]:
    """Compute each path's features and its ratio of non-link text.

    Per-container features help because article paragraphs share one container, while comments and
    teasers each have their own.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    features, non_link_ratios = {}, {}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        length = len(text) - sum(block.link_chars for block in path_blocks)
        non_link_ratios[path] = length / len(text)
        punctuation = (
            1 + len(_PUNCTUATION_PATTERN.findall(text)) * non_link_ratios[path]
        )
        counts = len(path_blocks), regions[path.parent or path].n_elements
        features[path] = tuple(
            total / count for count in counts for total in (length, punctuation)
        )
    return features, non_link_ratios


def _assign_regions(paths: list[TagPath]) -> Regions:
    """Map each path to its region: the enclosing article, or else the nearest container."""
    regions = {paths[0]: paths[0]}
    for path in paths[1:]:
        parent_region = regions[path.parent]
        is_subsection = (
            path.tag == "section"
            and not path.label.name
            and parent_region.parent is not None
        )
        inherits_region = (
            path.tag in _TEXT_TAGS or is_subsection or parent_region.tag == "article"
        )
        regions[path] = parent_region if inherits_region else path
    return regions


def _smooth_features(
    regions: Regions,
    features: dict[TagPath, Features],
    non_link_ratios: dict[TagPath, float],
) -> dict[TagPath, Features]:
    """Raise each path's features to its enclosing regions' maximum, scaled by its non-link ratio.

    Headings also inherit features from the sibling regions they introduce.
    """
    region_max = defaultdict(lambda: _ZERO_FEATURES)
    child_region_max = defaultdict(lambda: _ZERO_FEATURES)
    for path, path_features in features.items():
        region = regions[path]
        region_max[region] = _elementwise_max(region_max[region], path_features)
        child_region_max[region.parent] = _elementwise_max(
            child_region_max[region.parent], path_features
        )
    for path in regions:
        region_max[path] = _elementwise_max(region_max[path], region_max[path.parent])

    smoothed = {}
    for path, path_features in features.items():
        context_max = (
            _elementwise_max(region_max[path], child_region_max[regions[path]])
            if path.tag in HEADING_TAGS
            else region_max[path]
        )
        scale = (
            1.0
            if path.tag == "h1" and _is_article(regions[path])
            else non_link_ratios[path]
        )
        smoothed[path] = _elementwise_max(
            path_features, tuple(scale * value for value in context_max)
        )
    return smoothed


def _elementwise_max(left: Features, right: Features) -> Features:
    return tuple(map(max, left, right))


def _compute_path_weights(
    regions: Regions, features: dict[TagPath, Features]
) -> dict[TagPath, float]:
    """Compute weights that penalize paths outside the article, main element or headline region."""
    text_paths = {path for path, (length, *_) in features.items() if length}
    body_paths = {path for path in text_paths if path.tag not in HEADING_TAGS}
    weight_rules = (
        ({path for path in regions if path.tag == "article"}, _OUTSIDE_ARTICLE_WEIGHT),
        ({path for path in regions if path.tag == "main"}, _OUTSIDE_ARTICLE_WEIGHT),
        (
            {regions[path] for path in text_paths if path.tag == "h1"},
            _OUTSIDE_HEADLINE_WEIGHT,
        ),
    )
    weights = dict.fromkeys(features, 1.0)
    for content_paths, outside_weight in weight_rules:
        for path in regions:
            if path.parent in content_paths:
                content_paths.add(path)
        if content_paths & body_paths:
            for path in weights.keys() - content_paths:
                weights[path] *= outside_weight
    return weights
