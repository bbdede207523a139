"""Deterministic title analysis: current leaders, remaining contenders and winning scenarios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequered.functions.points import POINTS_POSITIONS, race_points, sprint_points
from chequered.keys import DRIVER_KEY, SERIES_KEY
from chequered.operators.joins import attach
from chequered.operators.ranking import top_rows
from chequered.projection.championship import Championship
from chequered.session import shuffle_partitions

FIRST_NON_SCORING_PLACE = POINTS_POSITIONS + 1


def current_leaders(drivers_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each series' top `n` drivers by list rank. Their `gap` to the leader may be negative."""
    leaders_df = top_rows(drivers_df, SERIES_KEY, ["list_rank", "driver"], n, "line_no")
    leader_points = F.min_by("points", "line_no").over(Window.partitionBy(*SERIES_KEY))
    return leaders_df.withColumn("gap", leader_points - F.col("points"))


def champion_margin(drivers_df: DataFrame, final_standings_df: DataFrame) -> DataFrame:
    """Return the champion, runner-up and final margin, with the current gap between the top two."""
    champion_filter = "FILTER (WHERE final_position = 1)"
    runner_up_filter = "FILTER (WHERE final_position = 2)"
    points_sql = "max(predicted_final_points)"
    outcome_df = final_standings_df.groupBy(*SERIES_KEY).agg(
        F.expr(f"max(driver) {champion_filter} AS champion"),
        F.expr(f"max(team) {champion_filter} AS champion_team"),
        F.expr(f"{points_sql} {champion_filter} AS champion_points"),
        F.expr(f"max(driver) {runner_up_filter} AS runner_up"),
        F.expr(
            f"{points_sql} {champion_filter} - {points_sql} {runner_up_filter} AS margin"
        ),
    )
    current_gap_df = (
        current_leaders(drivers_df, 2)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("max(gap) FILTER (WHERE line_no = 2) AS current_gap"),
            F.min_by("driver", "line_no").alias("leader"),
        )
    )
    joined_df = outcome_df.join(current_gap_df, SERIES_KEY)
    return joined_df.withColumn("leader_holds", F.expr("leader = champion")).drop(
        "leader"
    )


def title_contention(championship: Championship) -> DataFrame:
    """Compare each driver with their highest-scoring `rival`. A possible tie counts as in contention."""
    top_two_df = (
        top_rows(
            championship.drivers,
            SERIES_KEY,
            [F.desc("points"), "list_rank", "driver"],
            2,
            "rank",
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "driver", "points"))).alias(
                "top"
            )
        )
    )
    return (
        championship.with_races_left(
            attach(championship.drivers, top_two_df, SERIES_KEY)
        )
        .withColumn("top", F.expr("get(top, IF(driver = top[0].driver, 1, 0))"))
        .withColumns(
            {
                "rival": F.col("top.driver"),
                "best_rival_points": F.col("top.points"),
                "max_points": F.expr("points + points_available"),
                "in_contention": F.expr(
                    "coalesce(points + points_available >= top.points, true)"
                ),
                "clinched": F.expr(
                    "coalesce(points > top.points + points_available, true)"
                ),
            }
        )
        .drop("top")
    )


def paths_to_title(championship: Championship) -> DataFrame:
    """Enumerate each contender's title-winning scenarios and the rival results they require.

    A scenario has `wins` victories, `sprint_wins` of them on sprint weekends, and `other_place` in
    every other race. Place 11 represents any non-scoring finish, and sprint results are assumed to
    match race results. Scenarios that end below the best rival's current points are excluded. The
    contender wins the title if all rivals stay below `final_points`, so each scenario has one row
    per `rival` still in contention, or a single row with a null rival if there are none:

    - `rival_must_gain_under` is the exclusive upper bound on the rival's additional points;
    - `rival_can_gain` is the most the rival can score from the places the contender does not take;
    - `rival_best_place` is the best place the rival can take in every race and still fall short;
    - `outcome` is `guaranteed` if the rival cannot reach `final_points`, `tie_at_best` if the
      contender only matches the rival's current points, and otherwise `needs_help`.
    """
    other_place = F.col("other_place")
    first_place = F.lit(1)
    places = F.sequence(first_place, F.lit(FIRST_NON_SCORING_PLACE))
    contenders_df = title_contention(championship).filter("in_contention").drop("rival")
    rivals_df = contenders_df.selectExpr(
        "series_id AS rival_series", "driver AS rival", "points AS held"
    )
    min_sprint_wins = "greatest(wins - races_left + sprints_left, 0)"
    max_sprint_wins = "least(wins, sprints_left)"
    # Set the partition count explicitly, since AQE would size partitions before the rows are exploded.
    spark = championship.spark
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    scenarios_df = (
        contenders_df.join(
            rivals_df, F.expr("series_id = rival_series AND driver != rival"), "left"
        )
        .repartition(num_partitions, *DRIVER_KEY, "rival")
        .withColumn("wins", F.explode(F.expr("sequence(0, int(races_left))")))
        .withColumn(
            "sprint_wins",
            F.explode(
                F.expr(f"sequence(int({min_sprint_wins}), int({max_sprint_wins}))")
            ),
        )
        .withColumn("other_place", F.explode(places))
        .filter("(wins = races_left) = (other_place = 1)")
        .withColumn(
            "final_points",
            F.col("points") + _points_for_scenario(first_place, other_place),
        )
        .filter("best_rival_points IS NULL OR final_points >= best_rival_points")
        .withColumn("rival_must_gain_under", F.expr("final_points - held"))
        .withColumn("_others", F.expr("double(races_left - wins)"))
        .withColumn("_other_sprints", F.expr("double(sprints_left - sprint_wins)"))
    )
    gain_limit = F.col("rival_must_gain_under")

    def compute_rival_gain(place: int) -> Column:
        """Return a rival's points for `place` in every race, or one place lower if the contender has it."""
        points_if_taken, points_if_free = (
            _points_for_place(p, "_others", "_other_sprints")
            for p in (place + 1, place)
        )
        other_race_points = F.when(other_place == place, points_if_taken).otherwise(
            points_if_free
        )
        return (
            _points_for_place(max(place, 2), "wins", "sprint_wins") + other_race_points
        )

    # Unroll over places, since Spark's higher-order array functions do not support codegen.
    candidate_places = [
        F.when(compute_rival_gain(place) < gain_limit, place)
        for place in range(1, FIRST_NON_SCORING_PLACE + 1)
    ]
    outcome = (
        F.when(F.isnull("rival") | (compute_rival_gain(1) < gain_limit), "guaranteed")
        .when(gain_limit == 0, "tie_at_best")
        .otherwise("needs_help")
    )
    return scenarios_df.select(
        *DRIVER_KEY,
        "wins",
        "sprint_wins",
        F.nullif(other_place, first_place).alias("other_place"),
        "final_points",
        "rival",
        "rival_must_gain_under",
        F.when(F.isnotnull("rival"), compute_rival_gain(1)).alias("rival_can_gain"),
        F.coalesce(*candidate_places).alias("rival_best_place"),
        outcome.alias("outcome"),
    )


def _points_for_place(place: int, race_count_col: str, sprint_count_col: str) -> Column:
    """Return the total points for finishing in `place` in the given number of races and sprints."""
    return F.col(race_count_col) * race_points(F.lit(place)) + F.col(
        sprint_count_col
    ) * sprint_points(F.lit(place))


def _points_for_scenario(place_in_wins: Column, other_place: Column) -> Column:
    """Return the points for `place_in_wins` in races the contender wins and `other_place` in the rest."""
    sprint_wins = F.col("sprint_wins")
    return (
        F.col("wins") * race_points(place_in_wins)
        + sprint_wins * sprint_points(place_in_wins)
        + F.expr("races_left - wins") * race_points(other_place)
        + (F.col("sprints_left") - sprint_wins) * sprint_points(other_place)
    )
