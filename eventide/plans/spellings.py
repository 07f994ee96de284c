"""Stray spellings of page paths: which paths name the same article.

Pages are counted exactly as stored, so an article linked once with a capital
letter or a trailing slash has two entries on a leaderboard. The mapping made
here leads each such spelling to the article's most viewed one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import is_article
from eventide.operators.records import distinct_records
from eventide.plans.articles import DISTINCT_ARTICLES_SQL, page_views
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

_NEXT = "%[89AB][0-9A-F]"
#: Percent escapes of one character: an ASCII letter, digit or ``-._~``, or
#: any character of two to four bytes in valid UTF-8.
ESCAPED_CHARACTER = "|".join(
    [
        "%2[DE]|%3[0-9]|%[46][1-9A-F]|%[57][0-9A]|%5F|%7E",
        f"%C[2-9A-F]{_NEXT}|%D[0-9A-F]{_NEXT}",
        f"%E0%[AB][0-9A-F]{_NEXT}|%E[1-9A-CEF]{_NEXT}{_NEXT}|%ED%[89][0-9A-F]{_NEXT}",
        f"%F0%[9AB][0-9A-F]{_NEXT}{_NEXT}|%F[1-3]{_NEXT}{_NEXT}{_NEXT}|%F4%8[0-9A-F]{_NEXT}{_NEXT}",
    ]
)


def unescaped(path: Column) -> Column:
    """Replace the percent escapes of ``ESCAPED_CHARACTER`` by their characters, once."""
    pieces = F.regexp_extract_all(path, F.lit(f"(?is){ESCAPED_CHARACTER}|.[^%]*"), F.lit(0))
    escape = F.lit(rf"(?i)\A(?:{ESCAPED_CHARACTER})\z")
    characters = F.transform(
        pieces, lambda p: F.when(F.regexp_like(p, escape), F.unhex(F.replace(p, F.lit("%"), F.lit(""))).cast("string")).otherwise(p)
    )
    return F.when(path.contains("%"), F.array_join(characters, "")).otherwise(path)


def article_path(page: Column) -> Column:
    """What all spellings of an article's path have in common."""
    trimmed = F.rtrim(unescaped(page), F.lit(" /"))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def page_aliases(articles: DataFrame) -> DataFrame:
    """Each spelling that isn't its article's main one, with that one and its own ``views``.

    The main spelling has the most views, the first in code-point order among
    equals. Views are counted before paths are compared, so each path is
    normalised once however often it was viewed.
    """
    pages = articles.groupBy("page").agg(F.count(F.lit(1)).alias("views")).withColumn("article", article_path(F.col("page")))
    main = (
        pages.groupBy("article")
        .agg(F.min(F.struct(-F.col("views"), "page")).alias("main"), F.count(F.lit(1)).alias("spellings"))
        .where("spellings > 1")
        .select("article", F.col("main.page").alias("main_page"))
    )
    return pages.join(main, "article").where("page != main_page").select("page", "main_page", "views")


def page_alias_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mapping of stray spellings to main ones, written as a table."""
    articles = distinct_records(page_views(spark, base_dir).where(is_article("flags")).select("partition", "offset", "page"))
    return write_and_read(spark, page_aliases(articles), f"{run_folder(spark, 'page_aliases')}/aliases")


# --- reference SQL (DuckDB) -----------------------------------------------------

PAGE_ALIAS_SQL = f"""
WITH {DISTINCT_ARTICLES_SQL},
pages AS (SELECT page, count(*) AS views FROM arts GROUP BY ALL),
pieces AS (SELECT *, regexp_extract_all(page, '(?is){ESCAPED_CHARACTER}|.[^%]*') AS parts FROM pages),
plain AS (
  SELECT page, views, translate(rtrim(array_to_string(list_transform(parts, lambda p:
           CASE WHEN regexp_full_match(p, '(?i){ESCAPED_CHARACTER}') THEN url_decode(p) ELSE p END), ''), ' /'),
         '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS article
  FROM pieces
),
mapped AS (SELECT *, first(page) OVER (PARTITION BY article ORDER BY views DESC, page) AS main_page FROM plain)
SELECT page, main_page, views FROM mapped WHERE page <> main_page
"""
