"""Parse stored web pages with JVM regular expressions to avoid serializing them to Python.

All quantifiers are possessive or apply to single characters, which prevents stack overflows
on long pages. As in browsers, closing tags are optional for cells, rows and anchors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from caderneta.functions.binding import let
from caderneta.functions.entities import decode_entities
from caderneta.functions.text import strip

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_ANY_TAG = rf"</?[a-zA-Z]{_ATTRIBUTES}>"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_COMMENT_OR_SCRIPT = rf"(?is)<!--.*?(?:-->|\z)|(<(script|style){_TAG_NAME_END}{_ATTRIBUTES}>).*?(?=</\2|\z)"
_PLACEHOLDER = "</comment>"


def _find_all(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _build_element_pattern(tag_names: str, stop_tags: str) -> str:
    """Build a regex that captures an element's content in group 1, up to the next tag named in `stop_tags`."""
    stop_pattern = rf"/?(?:{stop_tags}){_TAG_NAME_END}"
    return rf"(?i)<(?:{tag_names}){_TAG_NAME_END}{_ATTRIBUTES}>((?:[^<]++|<(?!{stop_pattern}))*+)"


def strip_comments_and_scripts(html: Column) -> Column:
    """Remove comments and the contents of script and style elements.

    Each is replaced by a placeholder closing tag so that adjacent text nodes are not merged.
    """
    return regexp_replace(html, _COMMENT_OR_SCRIPT, f"$1{_PLACEHOLDER}")


def plain_text(markup: Column) -> Column:
    """Convert an HTML fragment to text by removing tags, decoding entities and trimming whitespace."""
    has_markup = markup.contains("<") | markup.contains("&")
    return strip(
        when(
            has_markup, decode_entities(regexp_replace(markup, _ANY_TAG, ""))
        ).otherwise(markup)
    )


def extract_text(markup: Column) -> Column:
    """Decode and trim each text node of an HTML fragment, then concatenate them without a separator."""
    return array_join(
        transform(split(markup, _ANY_TAG), lambda node: strip(decode_entities(node))),
        "",
    )


def extract_opening_tag_names(markup: Column) -> Column:
    """Return the distinct lowercased names of the opening tags, in order of first appearance."""
    raw_names = array_distinct(
        _find_all(markup, rf"<([a-zA-Z][^\s/>]*+){_ATTRIBUTES}>")
    )
    return array_distinct(transform(raw_names, lambda name: lower(name)))


def anchors(markup: Column) -> Column:
    """Extract the anchors that have an href, in document order, as structs of the raw `href` and `content`."""
    skipped_attribute = (
        rf"[\s/]*+(?!href[\s=/>])[^\s=/>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    )
    href_pattern = rf"""(?i)\A<a(?:{skipped_attribute})*+[\s/]*+href(?:\s*+=\s*+({_ATTRIBUTE_VALUE}))?"""
    anchor_pattern = _build_element_pattern("a", "a")
    return transform(
        F.filter(
            _find_all(markup, anchor_pattern, 0),
            lambda anchor: anchor.rlike(href_pattern),
        ),
        lambda anchor: struct(
            regexp_replace(
                regexp_extract(anchor, href_pattern, 1),
                r"""(?s)\A(["'])(.*)\1\z""",
                "$2",
            ).alias("href"),
            regexp_extract(anchor, anchor_pattern, 1).alias("content"),
        ),
    )


def tables(markup: Column) -> Column:
    """Extract each table's markup in document order. Nested tables are split out of their parents.

    The page is split at every table tag. Sorting by depth and position makes each table's segments contiguous,
    starting with the one that holds its opening tag.
    """

    def sort_by_depth(segments: Column) -> Column:
        def assign_depths(is_opening: bool) -> Column:
            # The n-th segment of one type (opening or closing) follows n of that type and `at` - n of the other.
            def with_depth(segment: Column, n: Column) -> Column:
                return struct(
                    ((2 * n + 1 - segment["at"]) * (1 if is_opening else -1)).alias(
                        "depth"
                    ),
                    segment.alias("piece"),
                )

            return transform(
                F.filter(segments, lambda segment: segment["opens"] == is_opening),
                with_depth,
            )

        return sort_array(concat(assign_depths(True), assign_depths(False)))

    def assemble_tables(ordered: Column) -> Column:
        def mark_run_start(entry: Column, i: Column) -> Column:
            return when(
                entry["piece"]["opens"]
                | (entry["depth"] != get(ordered, i - 1)["depth"]),
                i,
            )

        def concat_runs(starts: Column) -> Column:
            def concat_run(start: Column, n: Column) -> Column:
                first = ordered[start]["piece"]
                stop = coalesce(get(starts, n + 1), size(ordered))
                texts = transform(
                    sequence(start, stop - 1), lambda i: ordered[i]["piece"]["text"]
                )
                return when(
                    first["opens"],
                    struct(
                        first["at"].alias("at"), array_join(texts, "").alias("text")
                    ),
                )

            return sort_array(array_compact(transform(starts, concat_run)))["text"]

        return let(array_compact(transform(ordered, mark_run_start)), concat_runs)

    def to_segment(text: Column, index: Column) -> Column:
        return struct(
            index.alias("at"),
            text.rlike(rf"(?i)\A<table{_TAG_NAME_END}").alias("opens"),
            text.alias("text"),
        )

    return let(
        let(
            transform(split(markup, rf"(?i)(?=</?table{_TAG_NAME_END})"), to_segment),
            sort_by_depth,
        ),
        assemble_tables,
    )


def extract_header_cells(table: Column) -> Column:
    """Return the inner HTML of each th cell in a table."""
    return _find_all(table, _build_element_pattern("th", "td|th|tr"))


def table_rows(table: Column) -> Column:
    """Return a table's rows, each as an array of the inner HTML of its td and th cells."""
    cell_pattern = _build_element_pattern("td|th", "td|th")
    return transform(
        _find_all(table, _build_element_pattern("tr", "tr")),
        lambda row: _find_all(row, cell_pattern),
    )


def extract_plain_cell_runs(markup: Column) -> Column:
    """Return each run of consecutive attribute-free td cells, inside a table or not, as an array of inner HTML."""
    cell_pattern = (
        rf"<td\s*+>((?:[^<]++|<(?!/?(?:td|th|tr){_TAG_NAME_END}))*+)</td\s*+>"
    )
    runs = _find_all(markup, rf"(?i)(?:{cell_pattern}\s*+)++", 0)
    return transform(runs, lambda run: _find_all(run, f"(?i){cell_pattern}"))


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve a relative `href` against `base_url` and remove dot segments (RFC 3986)."""
    pattern = r"(?s)\A([a-zA-Z][a-zA-Z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(.*)"
    scheme, host, path, query, fragment = (
        regexp_extract(href, pattern, group) for group in range(1, 6)
    )
    base_scheme, base_host, base_path, base_query = (
        regexp_extract(base_url, pattern, group) for group in range(1, 5)
    )
    is_same_page = (host == "") & (path == "")
    merged_path = (
        when(is_same_page, base_path)
        .when((host != "") | path.startswith("/"), path)
        .when((base_host != "") & (base_path == ""), concat(lit("/"), path))
        .otherwise(concat(regexp_extract(base_path, r"(?s)\A(.*/)", 1), path))
    )
    return when(scheme != "", href).otherwise(
        concat(
            base_scheme,
            when(host == "", base_host).otherwise(host),
            _remove_dot_segments(merged_path),
            when(is_same_page & (query == ""), base_query).otherwise(query),
            fragment,
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    segments = _find_all(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/[^/]*|[^/]+", 0)
    return aggregate(
        segments,
        lit(""),
        lambda acc, segment: when(segment == "/.", acc)
        .when(segment == "/..", regexp_replace(acc, r"/[^/]*\z", ""))
        .otherwise(concat(acc, segment)),
    )
