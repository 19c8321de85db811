"""The main text of web pages, by wrapper induction over the pages of a host.

Each page's tree is aligned with those of a few pages of middling length of its
host.  Blocks that keep their text on nearly all pages are template; those that
vary are content.  Elements for page furniture (menus, footers, forms) are never
content, and where a page marks most of its text as the article, nothing outside
it is.  An element that is only named like furniture is left out if an article
remains without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.page_tree import Node, aligned, blocks, read_page
from threadlens.llm.storage import small_side, stored

# Share of a host's pages on which a block must keep its text to be template, and
# the pages that a host needs before any is.
CONSTANT_SHARE = 0.8
FEWEST_PAGES = 5
# What remains without an element named like furniture must be this share of it at least.
SCRAP = 0.1
# Where in the order of length the pages stand that a host's others are aligned with.
MIDDLING = [0.3, 0.5, 0.7]
# Characters of such pages that are sent to every executor; more are joined by shuffle.
BROADCAST_CHARS = 64_000_000


def _key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _constants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of every page, the blocks with the same text as their counterpart on one of the host's middling pages."""
    trees: dict[str, list[Node]] = {}
    for batch in batches:
        hosts, texts = [], []
        for host, page, middling in zip(batch["_host"], batch["_html"], batch["_middling"]):
            if host not in trees:
                trees = ({} if len(trees) > 1000 else trees) | {host: [read_page(other) for other in middling]}
            tree = read_page(page)
            same = {_key(a.text) for other in trees[host] for a, b in aligned(other, tree)[1] if a.text == b.text}
            hosts += [host] * len(same)
            texts += same
        if hosts:
            yield pd.DataFrame({"_host": hosts, "_text": texts})


def _chars(found: list[Node]) -> int:
    return sum(len(b.text) for b in found)


def _without_hinted(found: list[Node]) -> list[Node]:
    """The blocks but for those in elements named like furniture that the article can do without.

    An element that is named like content too must hold less than half of the
    text; another one, such as the readers' comments, may be longer than the
    article, as long as what remains is no mere scrap beside it.
    """
    held: dict[tuple[int, bool], int] = {}
    for b in found:
        for hint in b.hints:
            held[hint] = held.get(hint, 0) + len(b.text)
    total = _chars(found)
    kept = {hint for hint, chars in held.items() if (2 * chars >= total if hint[1] else SCRAP * chars > total - chars)}
    return [b for b in found if kept.issuperset(b.hints)]


def _article(found: list[Node]) -> list[Node]:
    """The blocks of the article: those that the page marks as such if they are most of the text, else all but menus."""
    found = _without_hinted(found)
    marked = [b for b in found if b.article]
    if 2 * _chars(marked) >= _chars(found):
        return _without_hinted(marked)
    return [b for b in found if b.linked < 0.9 * len(b.text)]


def _main_text(page: str | None, template: frozenset[int]) -> str:
    found = [b for b in blocks(read_page(page)) if not b.furniture]
    varying, whole = _article([b for b in found if _key(b.text) not in template]), _article(found)
    # Where most of a page is the same as elsewhere, the page is a copy and not its template.
    return "\n\n".join(b.text for b in (whole if 2 * _chars(varying) < _chars(whole) else varying))


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [_main_text(page, frozenset() if template is None else frozenset(template))
                 for page, template in zip(batch["_html"], batch["_template"])]
        yield pd.DataFrame({"_id": batch["_id"], "_url": batch["_url"], "text": texts, "n_chars": [len(t) for t in texts]})


def _with_host_table(pages: DataFrame, table: DataFrame, chars: int) -> DataFrame:
    return pages.join(F.broadcast(table) if chars <= BROADCAST_CHARS else table, "_host", "left")


def extract_main_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The article of every page, without the furniture around it.

    Returns one row per input row: the id, the url, ``text`` and ``n_chars``.
    Blocks stand in page order, two line breaks apart, white space within one
    made single.  Null or empty html gives an empty text.  Pages without a url
    share a host of their own.  Hosts of few pages have no template.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    rows = pages.select(F.col(id_column).alias("_id"), F.col(url_column).alias("_url"), host.alias("_host"),
                        F.col(html_column).alias("_html"))
    filled = rows.filter(F.length("_html") > 0).select("_host", "_html")
    size = F.length("_html")
    hosts = stored(filled.groupBy("_host").agg(F.count("*").alias("_pages"), F.percentile_approx(size, MIDDLING).alias("_sizes"))
                   .filter(F.col("_pages") >= FEWEST_PAGES), "hosts")
    middling = filled.join(small_side(hosts), "_host").filter(F.array_contains("_sizes", size)) \
                     .groupBy("_host", size.alias("_size")).agg(F.min("_html").alias("_page"))
    middling = stored(middling.groupBy("_host").agg(F.collect_list("_page").alias("_middling"), F.sum("_size").alias("_size")), "host-pages")
    chars = middling.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    beside = _with_host_table(filled, middling.drop("_size"), chars).filter("_middling IS NOT NULL")
    same = beside.mapInPandas(_constants, "_host string, _text long").groupBy("_host", "_text").agg(F.count("*").alias("_n"))
    constant = same.join(hosts.select("_host", "_pages"), "_host").filter(F.col("_n") >= CONSTANT_SHARE * F.col("_pages"))
    templates = stored(constant.groupBy("_host").agg(F.collect_list("_text").alias("_template")), "host-templates")
    size = templates.agg(F.coalesce(F.sum(F.size("_template") + 8), F.lit(0))).first()[0]
    out = _with_host_table(rows, templates, 8 * size).select("_id", "_url", "_html", "_template")
    id_type = rows.schema["_id"].dataType.simpleString()
    return out.mapInPandas(_extracted, f"_id {id_type}, _url string, text string, n_chars long") \
              .withColumnsRenamed({"_id": id_column, "_url": url_column})
