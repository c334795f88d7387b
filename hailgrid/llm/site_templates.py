"""Extract articles from web pages by removing the template shared by each host's pages."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from hailgrid.llm.arrays import batch_texts
from hailgrid.llm.articles import extract_article_text, find_prose_elements
from hailgrid.llm.frames import (
    MAX_BROADCAST_ROWS,
    as_nondeterministic,
    temp_column_names,
)
from hailgrid.llm.html_tree import parse
from hailgrid.llm.words import BATCH_BYTES
from hailgrid.operators.skew import MAX_HOT_KEYS, join_skewed
from hailgrid.workspace import materialize, materialize_with_count

# Sentinel subtree added to every page, so that its count equals the host's page count.
_PAGE_SENTINEL = 0
_PAGES_PER_SALT = 5000


@dataclass(frozen=True)
class TemplateRule:
    """Page frequency thresholds for treating a subtree as part of a host's template."""

    min_pages: int = 4
    min_share: float = 0.4
    # Articles may quote the same sentence, so prose-like subtrees need a higher threshold.
    min_prose_share: float = 0.8


def extract_articles(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    html: str = "html",
    url: str = "url",
    broadcast_subtrees: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a `text` column with each page's article, one block per line in document order.

    Removes the host's template and any element marked up as a menu, header, footer, sidebar,
    notice, advert, form or comment. Character references are decoded, and whitespace within a block
    is collapsed to one space. Null pages yield empty text. Markup may be malformed or nested to any
    depth. Pages without a host have no template. Duplicate rows are preserved. Pages may be of any
    length, other columns pass through, and empty input yields empty output.
    """
    templates, n_subtrees = materialize_with_count(
        find_site_templates(pages, rule, html=html, url=url)
    )
    host, digests, salts, salt = temp_column_names(
        pages, "host", "digests", "salts", "salt"
    )
    host_templates = templates.groupBy(col("host").alias(host)).agg(
        collect_list("subtree").alias(digests)
    )
    pages_with_host = pages.withColumn(host, extract_host(url))
    if n_subtrees <= broadcast_subtrees:
        joined = pages_with_host.join(broadcast(host_templates), host, "left")
    else:
        n_salts = ceil(count("*") / _PAGES_PER_SALT).alias(salts)
        salt_counts = materialize(pages_with_host.groupBy(host).agg(n_salts))
        hot_hosts = broadcast(
            salt_counts.orderBy(desc(salts), host).limit(MAX_HOT_KEYS)
        )
        salt_factor = coalesce(salts, lit(1))
        replicated_templates = host_templates.join(hot_hosts, host, "left").select(
            host, digests, explode(sequence(lit(0), salt_factor - 1)).alias(salt)
        )
        page_salt = pmod(xxhash64(url, html), salt_factor)
        salted_pages = pages_with_host.join(hot_hosts, host, "left").withColumn(
            salt, page_salt
        )
        joined = salted_pages.join(replicated_templates, [host, salt], "left")

    @arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html_batch, template_batch in batches:
            digest_sets = (set(template.as_py() or ()) for template in template_batch)
            for chunk in batch_texts(html_batch, BATCH_BYTES):
                yield pa.array(
                    [
                        extract_article_text(parse(page), next(digest_sets))
                        for page in chunk
                    ]
                )

    extracted = joined.withColumn(
        "text", as_nondeterministic(extract_text)(html, digests)
    )
    return extracted.drop(host, digests, salts, salt)


def extract_host(url: str) -> Column:
    """Return the lowercase host without user info, port or `www.`, or an empty string if absent."""
    pattern = r"^\s*(?:[a-z][a-z\d+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]{1,253})"
    return regexp_extract(lower(coalesce(url, lit(""))), pattern, 1)


def find_site_templates(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    *,
    html: str = "html",
    url: str = "url",
) -> DataFrame:
    """Return `(host, subtree, n_pages)` for each recurring subtree, counted over all pages.

    Pages with the same article count once, so an article served at many URLs is not mistaken for a
    template. A host's template is at most `1 / min_share` times the size of its average page.
    """

    def fingerprint_page(page: str) -> dict:
        elements = parse(page)
        prose = {element.digest for element in find_prose_elements(elements)}
        return {
            "article": xxhash.xxh3_64_intdigest(extract_article_text(elements)) - 2**63,
            "prose": list(prose),
            "layout": list(
                {_PAGE_SENTINEL, *(element.digest for element in elements)} - prose
            ),
        }

    hash_list_type = pa.list_(pa.int64())
    fields = [
        ("article", pa.int64()),
        ("prose", hash_list_type),
        ("layout", hash_list_type),
    ]

    @arrow_udf("article long, prose array<long>, layout array<long>")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in batch_texts(batch, BATCH_BYTES):
                yield pa.array(map(fingerprint_page, chunk), pa.struct(fields))

    fingerprints = (
        pages.select(extract_host(url).alias("host"), col(html).alias("html"))
        .filter("host != ''")
        .select("host", fingerprint_udf("html").alias("page"))
        .select("host", "page.*")
    )
    subtree_counts = materialize(
        fingerprints.selectExpr(
            "host",
            "article",
            "size(prose) AS n_prose",
            "posexplode(concat(prose, layout))",
        )
        .groupBy("host", col("col").alias("subtree"))
        .agg(
            count_distinct("article").alias("n_pages"),
            expr("any(pos < n_prose) AS prose"),
        )
        .filter(col("n_pages") >= rule.min_pages)
    )
    is_sentinel = col("subtree") == _PAGE_SENTINEL
    hosts = subtree_counts.filter(is_sentinel).select(
        "host", col("n_pages").alias("host_pages")
    )
    min_share = when(col("prose"), rule.min_prose_share).otherwise(rule.min_share)
    return (
        join_skewed(subtree_counts.filter(~is_sentinel), hosts, ["host"], "host_pages")
        .filter(col("n_pages") >= min_share * col("host_pages"))
        .select("host", "subtree", "n_pages")
    )
