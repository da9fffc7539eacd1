"""Card catalogue job: clean, profile, rank rarity, count self-kill attacks, duel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import clean, joins, stats

# Rarity names and their rank; anything else, or NULL, ranks 0.
RARITY_RANK = {"FREE": 1, "COMMON": 2, "RARE": 3, "EPIC": 4, "LEGENDARY": 5}
REQUIRED = ["artist", "attack", "health"]


def cards(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "cards")


def drop_incomplete_cards(spark: SparkSession, base: str) -> DataFrame:
    return clean.drop_incomplete(cards(spark, base), REQUIRED)


def profile_cards(spark: SparkSession, base: str) -> DataFrame:
    return stats.profile(drop_incomplete_cards(spark, base))


def _rarity_rank(df: DataFrame) -> DataFrame:
    return df.withColumn("rarity_rank", clean.encode_ordinal(F.col("rarity"), RARITY_RANK).cast("int"))


def mean_rarity_by_class(spark: SparkSession, base: str) -> DataFrame:
    ranked = _rarity_rank(drop_incomplete_cards(spark, base))
    return ranked.groupBy("cardClass").agg(
        F.count(F.lit(1)).alias("cards"), F.avg("rarity_rank").alias("average_rarity")
    )


def card_self_kill_turns(spark: SparkSession, base: str) -> DataFrame:
    df = cards(spark, base)
    return df.select("card_id", clean.ceil_div(F.col("health"), F.col("attack")).alias("self_kill_attacks"))


def card_row_ids(spark: SparkSession, base: str) -> DataFrame:
    df = cards(spark, base).select("card_id", "name")
    return clean.dense_position(df, [F.col("name").asc(), F.col("card_id").asc()], "row_pos").select(
        "card_id", "row_pos"
    )


def card_duel_wins(spark: SparkSession, base: str) -> DataFrame:
    df = drop_incomplete_cards(spark, base)
    return joins.duel_counts(df, "card_id", "cardClass", "health", "attack")


def analyse_cards(catalogue: DataFrame) -> DataFrame:
    """Cleaned cards of a catalogue with rarity rank, self-kill attack count and a row id."""
    df = _rarity_rank(clean.drop_incomplete(catalogue, REQUIRED))
    df = df.withColumn("self_kill_attacks", clean.ceil_div(F.col("health"), F.col("attack")))
    return clean.with_row_id(df, "row_id").select(
        "card_id", "name", "cardClass", "rarity_rank", "self_kill_attacks", "row_id"
    )


DROP_INCOMPLETE_CARDS_SQL = """
SELECT * FROM cards WHERE artist IS NOT NULL AND attack IS NOT NULL AND health IS NOT NULL
"""

MEAN_RARITY_BY_CLASS_SQL = """
SELECT cardClass, count(*) AS cards,
       avg(CASE rarity WHEN 'FREE' THEN 1 WHEN 'COMMON' THEN 2 WHEN 'RARE' THEN 3
                       WHEN 'EPIC' THEN 4 WHEN 'LEGENDARY' THEN 5 ELSE 0 END) AS average_rarity
FROM cards WHERE artist IS NOT NULL AND attack IS NOT NULL AND health IS NOT NULL
GROUP BY cardClass
"""

CARD_SELF_KILL_TURNS_SQL = """
SELECT card_id,
       CASE WHEN attack = 0 THEN -1
            WHEN health IS NULL OR attack IS NULL THEN NULL
            ELSE CAST(-floor(-health / attack) AS BIGINT) END AS self_kill_attacks
FROM cards
"""

CARD_ROW_IDS_SQL = """
SELECT card_id, row_number() OVER (ORDER BY name COLLATE "binary", card_id) AS row_pos FROM cards
"""

CARD_DUEL_WINS_SQL = """
WITH c AS (SELECT * FROM cards WHERE artist IS NOT NULL AND attack IS NOT NULL AND health IS NOT NULL),
p AS (
  SELECT l.card_id,
         CASE WHEN l.health <= 0 OR r.health <= 0 THEN 'loss'
              WHEN l.attack = 0 AND r.attack = 0 THEN 'undecided'
              WHEN l.attack = 0 THEN 'loss'
              WHEN r.attack = 0 THEN 'win'
              WHEN -floor(-r.health / l.attack) <= -floor(-l.health / r.attack) THEN 'win'
              ELSE 'loss' END AS o
  FROM c l JOIN c r ON l.cardClass = r.cardClass AND l.card_id <> r.card_id)
SELECT c.card_id,
       CAST(count(*) FILTER (WHERE o = 'win') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE o = 'loss') AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE o = 'undecided') AS BIGINT) AS undecided
FROM c LEFT JOIN p USING (card_id) GROUP BY c.card_id
"""

# Columns of the card table, in table order.
CARD_COLUMNS = ["card_id", "name", "artist", "attack", "health", "rarity", "cardClass", "cost", "text"]

PROFILE_CARDS_SQL = (
    "WITH c AS (SELECT * FROM cards WHERE artist IS NOT NULL AND attack IS NOT NULL AND health IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{col}' AS column_name, {i + 1} AS position, count(\"{col}\") AS non_null, "
        f"count(DISTINCT \"{col}\") + CAST(count(*) > count(\"{col}\") AS BIGINT) AS distinct_values FROM c"
        for i, col in enumerate(CARD_COLUMNS)
    )
)
