"""Extract the main text of web pages, with hosts agreeing on where it stands.

Pages of one host share a layout. Each page names the innermost container that
holds nearly all of its readable text, as a path of tags and classes with digits
generalised. Per host the path with most text behind it wins; a page whose text
stands elsewhere keeps its own. Text beside that container, such as a title or a
lead, belongs to the page too, unless most pages of the host repeat it there.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINER_SHARE = 0.9
# Fewer pages than these cannot agree that a text is furniture.
LEAST_PAGES = 3

# Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head nav header footer aside form script style noscript template iframe object svg button "
    "select textarea dialog".split()
)
# Words of a class, id or role that mark page furniture.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe widget".split()
)
CONTAINERS = frozenset("body main article section div table td center".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr th thead tbody tfoot caption blockquote pre "
    "figure figcaption address details summary fieldset hr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Open elements that a start tag ends.
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|template)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.I)


def _names(attributes: str) -> dict[str, str]:
    found = _ATTRIBUTE.findall(attributes) if "=" in attributes else ()
    return {name.lower(): a or b or c for name, a, b, c in found}


def _is_furniture(tag: str, attributes: str, names: dict[str, str], path: str) -> bool:
    if tag in ("html", "body", "main") or tag == "article" and ">article" not in path:
        return False
    words = re.split(r"[^a-z]+", " ".join(names.values()).lower())
    return not DROPPED_NAMES.isdisjoint(words) or bool(attributes and _HIDDEN.search(attributes))


def blocks(page: str, by_name: bool = True) -> Iterator[tuple[str, str]]:
    """Yield (container path, text) of each readable block in page order.

    Without ``by_name``, elements are only dropped by their tag.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    pending: list[str] = []

    def flush() -> Iterator[tuple[str, str]]:
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            yield stack[-1][1], text

    def close(tags: set[str], barrier: frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                del stack[depth:]
                return
            if stack[depth][0] in barrier:
                return

    at = 0
    for token in _TAG.finditer(page):
        if not stack[-1][2] and token.start() > at:
            pending.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            pending.append(" ")
        if tag in BLOCKS:
            yield from flush()
        if not tag or tag in VOID_TAGS:
            continue
        if token[2]:
            close({tag}, frozenset() if tag in CONTAINERS else CONTAINERS)
            continue
        if tag in BLOCKS:
            close({"p"}, CONTAINERS)
        if tag in CLOSED_BY:
            close(CLOSED_BY[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        _, path, dropped = stack[-1]
        names = _names(token[4])
        dropped = dropped or tag in DROPPED_TAGS
        dropped = dropped or by_name and _is_furniture(tag, token[4], names, path)
        if tag in CONTAINERS:
            kind = re.sub(r"\d+", "#", " ".join(names.get("class", "").split()[:1]))
            path = f"{path}>{tag}.{kind}" if kind else f"{path}>{tag}"
        stack.append((tag, path, dropped))
    if not stack[-1][2]:
        pending.append(html.unescape(page[at:]))
    yield from flush()


def readable_blocks(page: str | None) -> list[tuple[str, str]]:
    """The blocks of a page; names of classes are ignored if they would drop everything."""
    return list(blocks(page or "")) or list(blocks(page or "", by_name=False))


def main_container(found: list[tuple[str, str]]) -> tuple[str, int]:
    """The innermost path that holds nearly all text, and how much text that is.

    Parts of an ``article`` or ``main`` element are never chosen without the rest of it.
    """
    held: Counter[str] = Counter()
    for path, text in found:
        steps = path.split(">")
        for depth in range(1, len(steps) + 1):
            held[">".join(steps[:depth])] += len(text)
            if steps[depth - 1].split(".")[0] in ("article", "main"):
                break
    enough = CONTAINER_SHARE * sum(len(text) for _, text in found)
    deepest = max((p for p in held if held[p] >= enough), key=lambda p: p.count(">"), default="")
    return deepest, held[deepest]


def _within(path: str, container: str) -> bool:
    return f"{path}>".startswith(f"{container}>")


def _digest(text: str) -> int:
    hashed = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(hashed.digest(), "big", signed=True)


def container_digests(found: list[tuple[str, str]]) -> dict[str, int]:
    """Per container path, a digest of the path and the text directly in it.

    Parts of an ``article`` or ``main`` element are left out: they are never furniture.
    """
    held: dict[str, list[str]] = {}
    for path, text in found:
        if ">article" not in path and ">main" not in path:
            held.setdefault(path, [path]).append(text)
    return {path: _digest("\n".join(texts)) for path, texts in held.items()}


def page_text(found: list[tuple[str, str]], host_path: str | None, repeated: Iterable[int]) -> str:
    """The blocks of a page, one per line, without containers that its host repeats.

    What stands in the main container always stays. That is the host's, or the page's
    own one if the host's has no text here or lies apart from it.
    """
    main, _ = main_container(found)
    if host_path and (_within(host_path, main) or _within(main, host_path)):
        if any(_within(path, host_path) for path, _ in found):
            main = host_path
    known = set(repeated)
    digests = container_digests(found) if known else {}
    furniture = {path for path, digest in digests.items() if digest in known and not _within(path, main)}
    return "\n".join(text for path, text in found if path not in furniture)


def _vote(pages: pd.Series) -> pd.DataFrame:
    votes = []
    for page in pages:
        found = readable_blocks(page)
        path, chars = main_container(found)
        main = _digest("\n".join(text for at, text in found if _within(at, path)))
        votes.append((path, chars, main, list(container_digests(found).values())))
    return pd.DataFrame(votes, columns=["path", "chars", "main", "containers"])


def _extract(pages: pd.Series, paths: pd.Series, repeated: pd.Series) -> pd.Series:
    texts = [
        page_text(readable_blocks(page), path, () if known is None else known)
        for page, path, known in zip(pages, paths, repeated)
    ]
    return pd.Series(texts, dtype=object)


def _repeated_containers(votes: DataFrame) -> DataFrame:
    """``host, repeated``: digests of containers that over half of a host's pages have.

    Pages with the same main text count once, so copies of a page agree on nothing.
    """
    pages = votes.select("host", "main").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    containers = votes.select("host", "main", F.explode("containers").alias("container")).distinct()
    counts = containers.groupBy("host", "container").agg(F.count(F.lit(1)).alias("n"))
    agreed = counts.where(F.col("n") >= LEAST_PAGES).join(pages, "host").where("2 * n > pages")
    return agreed.groupBy("host").agg(F.collect_list("container").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` of ``pages(url, html, ...)`` by the main ``text``.

    Null, empty and textless pages give an empty text. Pages without a readable host
    keep all readable text. Ties between paths go to the first in text order.
    """
    vote = F.pandas_udf(_vote, "path string, chars long, main long, containers array<long>")
    extract = F.pandas_udf(_extract, "string")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    votes = (
        pages.select(host.alias("host"), vote("html").alias("vote"))
        .where("host IS NOT NULL AND vote.chars > 0")
        .select("host", "vote.*")
        .checkpoint()
    )
    paths = votes.groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    winners = paths.groupBy("host").agg(
        F.min(F.struct((-F.col("chars")).alias("rank"), "path")).getField("path").alias("__path")
    )
    layouts = winners.join(_repeated_containers(votes), "host", "left").select(
        F.col("host").alias("__host"), "__path", F.col("repeated").alias("__repeated")
    )
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return (
        pages.withColumn("__host", host)
        .join(layouts, "__host", "left")
        .select(*kept, extract("html", "__path", "__repeated").alias("text"))
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
