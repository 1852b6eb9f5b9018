"""What sources themselves say of the prices they found, such as low, typical or high."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.payloads.common import parsed_once

# Sources that give one level for a whole answer, and those that give one per listed trip.
ANSWER_LEVEL_SITES = ("serpapi", "searchapi")
NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _text(value: Column, path: str) -> Column:
    """The text at ``path``; NULL if there is none or something else."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(value, path, "string"))


def price_levels(payloads: DataFrame) -> DataFrame:
    """Per search, each price level its responses mention and how often.

    Answers with one level count once, by the search's first answer. Where every trip has a level, each mention
    counts; the text-summary source's only for trips with a price. Archived copies count once.
    """
    body = F.try_parse_json("body")
    trips = F.try_variant_get(body, "$", "array<variant>")
    priced = F.filter(trips, lambda t: F.schema_of_variant(F.try_variant_get(t, "$.total_price_as_number", "variant")).rlike(NUMBER))
    found = (
        F.when(F.col("site").isin(*ANSWER_LEVEL_SITES), F.array(_text(body, "$.price_insights.price_level")))
        .when(F.col("site") == "flightpowers", F.transform(priced, lambda t: _text(t, "$.price_range_in_relation_to_other_periods")))
        .otherwise(F.transform(trips, lambda t: _text(t, "$.priceLevel")))
    )
    answers = parsed_once(payloads, (*ANSWER_LEVEL_SITES, "flightpowers", "apify_google"), found.alias("levels"))
    one = F.col("site").isin(*ANSWER_LEVEL_SITES)
    searches = answers.groupBy("search_id", "site").agg(F.min_by(F.struct("levels"), "arrival_no").alias("first"), F.flatten(F.collect_list("levels")).alias("all"))
    mentions = searches.select("search_id", "site", F.explode(F.when(one, F.col("first.levels")).otherwise(F.col("all"))).alias("price_level"))
    return mentions.where("price_level is not null").groupBy("search_id", "site", "price_level").agg(F.count(F.lit(1)).alias("mentions"))


PRICE_LEVELS_SQL = """
WITH p AS (SELECT DISTINCT search_id, site, pass_no, arrival_no, body FROM payloads
           WHERE site IN ('serpapi', 'searchapi', 'flightpowers', 'apify_google') AND json_valid(body)),
one AS (SELECT search_id, site, CASE WHEN json_type(body, '$.price_insights.price_level') = 'VARCHAR'
          THEN json_extract_string(body, '$.price_insights.price_level') END AS price_level
        FROM p WHERE site IN ('serpapi', 'searchapi') QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY arrival_no) = 1),
trip AS (SELECT search_id, site, unnest(CAST(body AS JSON[])) AS t FROM p WHERE site IN ('flightpowers', 'apify_google') AND json_type(body) = 'ARRAY'),
many AS (SELECT search_id, site, json_extract_string(t, '$.price_range_in_relation_to_other_periods') AS price_level FROM trip
         WHERE site = 'flightpowers' AND json_type(t, '$.total_price_as_number') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         UNION ALL SELECT search_id, site, json_extract_string(t, '$.priceLevel') FROM trip WHERE site = 'apify_google')
SELECT search_id, site, price_level, count(*) AS mentions FROM (SELECT * FROM one UNION ALL SELECT * FROM many)
WHERE price_level IS NOT NULL GROUP BY ALL
"""
