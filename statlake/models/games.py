"""Models for collected games: team strength ratings and game outcome prediction."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    stack,
    struct,
    unix_date,
    when,
)

from statlake.functions.catalog import start_year
from statlake.models.collector import build_weighted_examples
from statlake.operators.joins import join_around_hot_keys
from statlake.sources.folders import TablePaths, ensure_checkpoint_dir, new_scratch_path
from statlake.sources.schemas import MASTER_GAMES_SCHEMA

SEASON = ["league_name", "season"]
TEAM_SEASON_KEY = [*SEASON, "team_id"]

# Weight of mean opponent strength in a team's own strength.
DAMPING = 0.8
BASE_RATING = 100
TOLERANCE = 1e-7
STEPS_PER_CHECKPOINT = 6

# Lookback windows for team form, in days: about one season, three years and eleven years.
HORIZONS = [240, 1100, 4000]
# Number of zero-margin pseudo-games that shrink a team's mean margin when the sample is small.
PRIOR_GAMES = 5


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season team ratings around 100 from opponent-adjusted point margins.

    A team's strength is its mean margin plus DAMPING times the mean strength of its opponents. All
    seasons are solved together, to within TOLERANCE, by fixed-point iteration over the matchup
    graph. Plain iteration only scales the error by DAMPING per step; Chebyshev acceleration
    halves it.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    home = col("home_team_id")
    away = col("away_team_id")
    margin = col("home_points") - col("away_points")
    team_margins = stack(lit(2), home, away, margin, away, home, -margin)
    matchups = (
        master_games.select(
            *SEASON, "game_id", home, away, "home_points", "away_points"
        )
        .dropna()
        .filter(start_year(col("season")).isNotNull() & (home != away))
        .distinct()
        .select(*SEASON, team_margins.alias("team_id", "opponent_id", "margin"))
        .groupBy(*TEAM_SEASON_KEY, "opponent_id")
        .agg(count("*").alias("meetings"), F.sum("margin").alias("margin"))
        .checkpoint()
    )
    teams = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("meetings").alias("games"),
        (F.sum("margin") / F.sum("meetings")).alias("mean_margin"),
    )

    # Zero-weight self-loops carry each team's current and previous strength into the next step.
    self_loops = teams.withColumns({"opponent_id": col("team_id"), "meetings": lit(0)})
    edges = (
        matchups.join(teams, TEAM_SEASON_KEY)
        .drop("margin")
        .unionByName(self_loops)
        .withColumn("weight", col("meetings") / col("games"))
        .checkpoint()
    )

    # The convergence bound holds in a norm that weights each team by its game count.
    max_margin, n_games = teams.agg(F.max(F.abs("mean_margin")), F.sum("games")).first()
    initial_error = 2 * (max_margin or 0) / (1 - DAMPING) * math.sqrt(n_games or 0)
    convergence_rate = DAMPING / (1 + math.sqrt(1 - DAMPING**2))
    n_steps = math.ceil(
        math.log(TOLERANCE / max(initial_error, TOLERANCE), convergence_rate)
    )

    is_self = col("team_id") == col("opponent_id")
    current, previous = (
        F.max(when(is_self, col(name))) for name in ("strength", "previous")
    )
    jacobi_update = F.max("mean_margin") + DAMPING * F.sum(
        col("weight") * col("strength")
    )
    strengths = teams.select(
        *TEAM_SEASON_KEY,
        col("mean_margin").alias("strength"),
        lit(0.0).alias("previous"),
    )
    chebyshev_weight = 2.0
    for step in range(1, n_steps):
        chebyshev_weight = 1 / (1 - DAMPING**2 * chebyshev_weight / 4)
        strength = previous + chebyshev_weight * (jacobi_update - previous)
        strengths = (
            edges.join(
                strengths.withColumnRenamed("team_id", "opponent_id"),
                [*SEASON, "opponent_id"],
            )
            .groupBy(*TEAM_SEASON_KEY)
            .agg(strength.alias("strength"), current.alias("previous"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            strengths = strengths.checkpoint()

    rating = BASE_RATING + col("strength")
    return teams.join(strengths, TEAM_SEASON_KEY).select(
        *teams.columns, rating.alias("rating")
    )


def game_outcome_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2023, 10, 1),
    model_dir: str | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Predict home win probability for games from `cutoff` onward, using both teams' past results.

    The model is trained on games before `cutoff` and saved to the new directory `model_dir`.
    With `reuse`, the model already saved there is loaded instead.
    """
    ensure_checkpoint_dir(spark)
    paths = TablePaths(spark, data_dir)
    master_games = spark.read.schema(MASTER_GAMES_SCHEMA).parquet(
        *paths["master_games"]
    )

    game_cols = [
        "game_date",
        "home_points",
        "away_points",
        "home_team_id",
        "away_team_id",
    ]
    games = (
        master_games.dropna(subset=["game_id", *game_cols])
        .groupBy("league_name", "game_id")
        .agg(F.max(struct(*game_cols)).alias("game"))
        .select("league_name", "game_id", "game.*")
        .checkpoint()
    )

    # Team form is the mean margin over each lookback window, using one row per earlier day. Spark
    # recomputes a sliding frame for every row; subtracting two cumulative sums takes linear time.
    team_window = Window.partitionBy("league_name", "team_id").orderBy(
        unix_date("game_date")
    )

    def rolling_sum(column: str, lookback_days: int) -> Column:
        preceding = team_window.rangeBetween(Window.unboundedPreceding, -1)
        expired = team_window.rangeBetween(
            Window.unboundedPreceding, -lookback_days - 1
        )
        sums = [
            coalesce(F.sum(column).over(frame), lit(0))
            for frame in (preceding, expired)
        ]
        return sums[0] - sums[1]

    margin = col("home_points") - col("away_points")
    team_margins = stack(lit(2), "home_team_id", margin, "away_team_id", -margin)
    means = [
        rolling_sum("margin", days) / (rolling_sum("games", days) + PRIOR_GAMES)
        for days in HORIZONS
    ]
    team_form = (
        games.select(
            "league_name", "game_date", team_margins.alias("team_id", "margin")
        )
        .groupBy("league_name", "game_date", "team_id")
        .agg(F.sum("margin").alias("margin"), count("*").alias("games"))
        .select("league_name", "game_date", "team_id", array(*means).alias("form"))
        .checkpoint()
    )
    for side in ("home", "away"):
        keys = ["league_name", "game_date", f"{side}_team_id"]
        games = join_around_hot_keys(
            games, team_form.toDF(*keys, f"{side}_form"), keys, "left"
        )

    form_diffs = {
        f"lead_{days}": col("home_form")[index] - col("away_form")[index]
        for index, days in enumerate(HORIZONS)
    }
    games = games.withColumns({"home_won": margin > 0, **form_diffs})
    is_training = col("game_date") < cutoff.date()

    if reuse:
        model = PipelineModel.load(model_dir)
    else:
        label = col("home_won").cast("double").alias("label")
        examples = games.filter(is_training).select(*form_diffs, label)
        assembler = VectorAssembler(inputCols=list(form_diffs), outputCol="features")
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1e-2,
            standardization=False,
            maxIter=15,
            tol=1e-4,
        )
        model = Pipeline(stages=[assembler, estimator]).fit(
            build_weighted_examples(examples, [0.0, 1.0])
        )
        model.save(model_dir or new_scratch_path(spark))

    win_probability = vector_to_array(col("probability"))[1]
    return model.transform(games.filter(~is_training)).select(
        "league_name",
        "game_id",
        "game_date",
        "home_won",
        win_probability.alias("home_win_chance"),
    )
