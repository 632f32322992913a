"""Jobs over game results (``games``): enriched results and season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import concat_columns, pick_greater, text
from kestrel.functions.predicates import filter_isin, filter_like
from kestrel.operators.relational import union_all
from kestrel.sources.tables import read_table

FOCUS_TEAMS = ["Harbor Owls", "Mesa Comets"]


def game_results_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Winner by runs (ties and NULL runs take the away team), a constant note, a match
    title and two name filters."""
    g = read_table(spark, root, "games")
    winner = pick_greater("home_final_runs", "away_final_runs", "home_team_name", "away_team_name")
    return g.select(
        "game_id",
        winner.alias("game_winner"),
        F.lit("this is a test").alias("test_column"),
        concat_columns("home_team_name", text(" vs. "), "away_team_name").alias("game_title"),
        filter_like("winner", "Nat%").alias("winner_like_nat"),
        filter_isin(winner, FOCUS_TEAMS).alias("in_focus"),
    )


GAME_RESULTS_ENRICHED_SQL = """
SELECT game_id,
       CASE WHEN home_final_runs > away_final_runs THEN home_team_name ELSE away_team_name END AS game_winner,
       'this is a test' AS test_column, home_team_name || ' vs. ' || away_team_name AS game_title,
       winner LIKE 'Nat%' AS winner_like_nat,
       (CASE WHEN home_final_runs > away_final_runs THEN home_team_name ELSE away_team_name END) IN ('Harbor Owls', 'Mesa Comets') AS in_focus
FROM games
"""


def game_team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins, losses, ties and runs for and against per team, home and away combined."""
    g = read_table(spark, root, "games")
    home = g.select(
        F.col("home_team_name").alias("team"), F.col("away_team_name").alias("opponent"), "winner",
        F.col("home_final_runs").alias("runs_for"), F.col("away_final_runs").alias("runs_against"),
    )
    away = g.select(
        F.col("away_team_name").alias("team"), F.col("home_team_name").alias("opponent"), "winner",
        F.col("away_final_runs").alias("runs_for"), F.col("home_final_runs").alias("runs_against"),
    )
    rows = union_all([home, away])
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count(F.when(F.col("winner") == F.col("team"), 1)).cast("bigint").alias("wins"),
        F.count(F.when(F.col("winner") == F.col("opponent"), 1)).cast("bigint").alias("losses"),
        F.count(F.when(F.col("winner").isNull(), 1)).cast("bigint").alias("ties"),
        F.sum("runs_for").cast("bigint").alias("runs_for"),
        F.sum("runs_against").cast("bigint").alias("runs_against"),
    )


GAME_TEAM_STANDINGS_SQL = """
WITH t AS (SELECT home_team_name AS team, away_team_name AS opp, winner, home_final_runs AS rf, away_final_runs AS ra FROM games
           UNION ALL SELECT away_team_name, home_team_name, winner, away_final_runs, home_final_runs FROM games)
SELECT team, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE winner = team) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE winner = opp) AS BIGINT) AS losses, CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS ties,
       CAST(sum(rf) AS BIGINT) AS runs_for, CAST(sum(ra) AS BIGINT) AS runs_against
FROM t GROUP BY team
"""
