"""One function per report, each taking ``(spark, base_dir)`` and returning a lazy DataFrame.

``base_dir`` holds the raw tables as ``<name>.parquet`` (pitches, players, outcome_codes,
pitch_codes, pitch_files, nightly_files, player_files, export_files). Parameters default to the published method's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmix.operators import analysis as an
from countmix.operators import atbats, chart, forecast, games
from countmix.operators import lookups as lk
from countmix.operators import opponents, persistence, sequences, similarity
from countmix.operators.documents import offspeed_profile_wide as _wide
from countmix.operators.quality import pitch_log_quality as _quality
from countmix.operators.rates import (
    frequent_pitch_types as _frequent,
    pitch_mix_by_count as _mix,
    league_rate_by_count as _league_rate,
    pitcher_repertoire as _repertoire,
)
from countmix.operators.scores import count_vs_overall as _vs_overall
from countmix.operators.scores import leaderboard
from countmix.operators.states import COUNT_STATE_COLUMNS, ELIGIBLE_COLUMNS, LINE_ORDER, scorable
from countmix.plans import jobs
from countmix.plans.season import QUALIFY_THRESHOLD, Season, season_scores_table
from countmix.session import fresh_dir, written_table
from countmix.sources import csv_lines as csv
from countmix.sources.documents_json import document_cells
from countmix.sources.export_archive import load_export_archive, parse_exports
from countmix.sources.nightly import load_nightly_files, resend_changes
from countmix.sources.player_files import load_player_files
from countmix.sources.tables import (
    read_export_files,
    read_nightly_files,
    read_pitch_files,
    read_pitches,
    read_player_files,
    read_players,
)


# -- lookups and enrichment ----------------------------------------------------------------
def outcome_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positional outcome classes for the distinct raw outcomes."""
    return lk.outcome_lookup(spark, read_pitches(spark, base_dir))


def pitch_class_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positional simplified types and fastball classes for the distinct raw pitch codes."""
    return lk.pitch_class_lookup(spark, read_pitches(spark, base_dir))


def player_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per player id."""
    return lk.player_directory(read_players(spark, base_dir))


def pitch_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pitch log with one row per pitch id (earliest load); writes it and a count of copies."""
    return jobs.pitch_log_dedup(spark, base_dir, fresh_dir(spark, "pitch_log_dedup"))


def enriched_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pitch with outcome class, pitch class and batter and pitcher names."""
    s = Season(spark, base_dir)
    joined = s.pitches.select(
        "pitch_id", "gid", "ab_num", "pitch_seq", "pitcher", "batter", "event", "pitch_type", "type"
    ).join(lk.unique_lookup(s.outcomes, "event", ["simple_event"]), on="event", how="left").join(
        lk.unique_lookup(s.classes, "pitch_type", ["simple_pitch_type", "fastball"]),
        on="pitch_type",
        how="left",
    )
    joined = lk.name_of(joined, s.written_directory, "batter", "batter_name")
    joined = lk.name_of(joined, s.written_directory, "pitcher", "pitcher_name")
    return joined.select(
        "pitch_id", "gid", "ab_num", "pitch_seq", "pitcher", "batter", "event", "pitch_type",
        "type", "simple_event", "simple_pitch_type", "fastball", "batter_name", "pitcher_name",
    )


# -- states --------------------------------------------------------------------------------
def count_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The count before and after every pitch."""
    return Season(spark, base_dir).states.select(*COUNT_STATE_COLUMNS)


def eligible_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorable pitches with the count they were thrown in and the pitcher's name."""
    s = Season(spark, base_dir)
    return lk.name_of(s.eligible, s.written_directory, "pitcher", "pitcher_name").select(
        *ELIGIBLE_COLUMNS
    )


# -- cells ---------------------------------------------------------------------------------
def count_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastball share and volume per observed (pitcher, count)."""
    return Season(spark, base_dir).rates.select(
        "pitcher", "pitcher_name", "count", "balls", "strikes", "ff_p", "num_count"
    )


def pitcher_repertoire(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastball-family flags, volume and overall fastball share per pitcher."""
    s = Season(spark, base_dir)
    rep = lk.name_of(_repertoire(s.tallies, s.min_share), s.directory, "pitcher", "pitcher_name")
    return rep.select(
        "pitcher", "pitcher_name", "sinker", "twoseam", "sinkfast", "cutter", "fourseam", "diffs",
        "num_total", "ff_p_total",
    )


def league_count_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each count's share of all scorable pitches."""
    return Season(spark, base_dir).league


def frequent_pitch_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw codes each pitcher threw more than 150 times."""
    return _frequent(Season(spark, base_dir).pitches, 150)


def pitch_mix_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each simplified pitch type per pitcher and count."""
    return _mix(Season(spark, base_dir).eligible)


def league_rate_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """League fastball share per count and throwing hand."""
    return _league_rate(Season(spark, base_dir).eligible)


# -- scores --------------------------------------------------------------------------------
def count_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified cells against the league-standardized share, with the deviation terms."""
    return Season(spark, base_dir).deviations


def predictivity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three count-dependence scores per qualified pitcher."""
    return Season(spark, base_dir).scores


def score_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published score, rank and field size per qualified pitcher."""
    return Season(spark, base_dir).ranking


def leaderboard_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest pitchers on each score."""
    return leaderboard(Season(spark, base_dir).scores, 10, highest=True)


def leaderboard_bottom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten lowest pitchers on each score."""
    return leaderboard(Season(spark, base_dir).scores, 10, highest=False)


def count_vs_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastball share in 3-0 against the unadjusted overall share."""
    s = Season(spark, base_dir)
    return _vs_overall(s.cells, s.directory, "3-0")


# -- documents -----------------------------------------------------------------------------
def offspeed_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified cells with offspeed share, score, rank and chart position."""
    return Season(spark, base_dir).grid_cells


def offspeed_profile_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per qualified pitcher, offspeed share per count as columns."""
    return _wide(Season(spark, base_dir).grid_cells)


def pitcher_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named qualified pitchers in export order."""
    return Season(spark, base_dir).roster


def pitcher_lookup(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """All qualified cells of the pitchers bearing ``name`` (by default the first roster name)."""
    s = Season(spark, base_dir)
    if name is None:
        first = s.roster.orderBy("position").select("pitcher_name").limit(1)
        return s.grid_cells.join(first, on="pitcher_name", how="left_semi").select(
            *s.grid_cells.columns
        )
    return s.grid_cells.where(F.col("pitcher_name") == F.lit(name))


def pitcher_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested chart document per named qualified pitcher."""
    return Season(spark, base_dir).documents.drop("position")


# -- chart data ----------------------------------------------------------------------------
def heatmap_corners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four polygon corners per qualified cell."""
    return chart.heatmap_corners(Season(spark, base_dir).cells)


def heatmap_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offspeed percent and volume labels per qualified cell."""
    return chart.heatmap_labels(Season(spark, base_dir).cells)


def heatmap_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer tiles per observed document cell."""
    return chart.heatmap_tiles(Season(spark, base_dir).documents)


def pitcher_headlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewer headline per document."""
    return chart.pitcher_headlines(Season(spark, base_dir).documents)


# -- at-bats and data quality --------------------------------------------------------------
def at_bat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per at-bat with pitch count, pitchers, outcome and a final-count check."""
    return atbats.at_bat_summary(Season(spark, base_dir).states)


def pitcher_change_at_bats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mid at-bat pitcher changes with the inherited count."""
    return atbats.pitcher_change_at_bats(Season(spark, base_dir).states)


def count_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each count leads to each next state."""
    return atbats.count_transitions(Season(spark, base_dir).states)


def outcome_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome classes by the count before the final pitch."""
    return atbats.outcome_by_count(Season(spark, base_dir).states)


def pitch_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies, NULLs, unknown codes, shared order keys and late loads in the raw log."""
    s = Season(spark, base_dir)
    return _quality(s.raw_pitches, s.outcomes, s.classes)


# -- analyses ------------------------------------------------------------------------------
def score_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation between each pair of the three scores."""
    return an.score_agreement(Season(spark, base_dir).scores)


def score_by_repertoire(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published score summarized by number of fastball types."""
    return an.score_by_repertoire(Season(spark, base_dir).scores)


def own_count_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own share of pitches per count beside the league share."""
    return an.own_count_mix(Season(spark, base_dir).cells)


def export_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified pitchers the export drops or must disambiguate."""
    s = Season(spark, base_dir)
    return an.export_gaps(s.ranking, s.directory)


def split_half_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published score on odd and even at-bats separately."""
    s = Season(spark, base_dir, list_long_games=True, groups={"half": an.half_of_at_bats()})
    return an.split_half_scores(s.group_tallies, s.ranking)


def platoon_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published score within same-hand and opposite-hand matchups."""
    s = Season(spark, base_dir)
    return an.platoon_scores(s.eligible, s.threshold)


def threshold_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualified pitchers and leader per qualification threshold."""
    return an.threshold_sensitivity(spark, Season(spark, base_dir).tallies)


def season_to_date_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and ranks as of the end of each month of the season."""
    s = Season(spark, base_dir, list_long_games=True)
    return an.season_to_date_scores(spark, s.eligible, threshold=s.threshold)


def approx_batters_faced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct batters per pitcher."""
    return an.approx_batters_faced(Season(spark, base_dir).clean_log)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles of the published score."""
    return an.approx_score_quantiles(Season(spark, base_dir).ranking)


def bootstrap_score_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap intervals of each qualified pitcher's published score."""
    s = Season(spark, base_dir)
    return an.bootstrap_score_intervals(s.eligible, s.ranking)


def count_shuffle_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permutation test of each qualified pitcher's published score."""
    return an.count_shuffle_test(Season(spark, base_dir).cells)


def fastball_count_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shrunken fastball probability per pitcher and count."""
    s = Season(spark, base_dir)
    return an.fastball_count_model(s.tallies, s.grid)


def fastball_count_model_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out log loss of the count model against the flat rate (odd at-bats train, even test)."""
    s = Season(spark, base_dir)
    return an.model_holdout(s.eligible, s.grid)


def similar_pitchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five pitchers whose fastball use shifts with the count most like each qualified one's."""
    s = Season(spark, base_dir)
    return similarity.similar_pitchers(s.cells, s.league, s.directory)


def pitcher_archetypes(
    spark: SparkSession, base_dir: str, threshold: int = QUALIFY_THRESHOLD
) -> DataFrame:
    """Qualified pitchers in four types by how their fastball use shifts with the count; writes the
    types' mean profiles."""
    s = Season(spark, base_dir, threshold=threshold)
    out = fresh_dir(spark, "pitcher_archetypes")
    pitchers, centers = similarity.pitcher_archetypes(s.cells, s.league)
    centers.write.mode("overwrite").parquet(f"{out}/centers")
    return lk.name_of(pitchers, s.directory, "pitcher", "pitcher_name").select(
        "pitcher", "pitcher_name", "archetype", "members", "distance"
    )


def sequence_predictivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far fastball use depends on the pitch before, beside how far it depends on the count."""
    s = Season(spark, base_dir, list_long_games=True)
    return sequences.sequence_predictivity(
        scorable(s.clean_log, s.classes), s.ranking, s.directory, s.threshold, s.long_games
    )


def predictivity_vs_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether predictable pitchers pay for it: the published score against at-bat outcomes."""
    s = Season(spark, base_dir)
    return persistence.predictivity_vs_results(s.ranking, s.states)


def opponent_adjusted_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often pitchers' and batters' at-bats reach base, adjusted for the opponents they faced."""
    return opponents.opponent_adjusted_rates(Season(spark, base_dir).ends)


def familiarity_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results and fastball use by how often the batter has already met the pitcher."""
    s = Season(spark, base_dir)
    return opponents.familiarity_effect(s.ends, s.eligible)


def fastball_change_dates(
    spark: SparkSession, base_dir: str, threshold: int = QUALIFY_THRESHOLD
) -> DataFrame:
    """The date that best splits each qualified pitcher's season by fastball use."""
    s = Season(spark, base_dir)
    return games.fastball_change_dates(s.eligible, s.directory, threshold)


def next_pitch_forecast(
    spark: SparkSession, base_dir: str, split_date: str = "2016-09-01"
) -> DataFrame:
    """Probability of a fastball before each pitch from ``split_date`` on, learned from those before."""
    return forecast.next_pitch_forecast(Season(spark, base_dir).eligible, split_date)


# -- raw files -----------------------------------------------------------------------------
def pitch_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the raw pitch files into typed rows; writes the pitch and quarantine tables."""
    out = fresh_dir(spark, "pitch_csv_scan")
    return csv.scan_pitch_files(read_pitch_files(spark, base_dir), out).select(*csv.GOOD_COLUMNS)


def csv_season_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw pitch files into a typed table; a rerun over the same files adds nothing."""
    state = fresh_dir(spark, "csv_season_load")
    lines = read_pitch_files(spark, base_dir)
    csv.load_pitch_files(lines, state)
    return csv.load_pitch_files(lines, state)


def csv_predictivity_scores(
    spark: SparkSession, base_dir: str, threshold: int = QUALIFY_THRESHOLD
) -> DataFrame:
    """Published scores straight from the raw files, pitch order being line order.

    The lines are parsed once into a written typed table (bad lines to its quarantine), which the
    count rebuild's passes then read by column instead of parsing every line again.
    """
    out = fresh_dir(spark, "csv_predictivity_scores")
    good = csv.scan_pitch_files(read_pitch_files(spark, base_dir), out)
    s = Season(
        spark,
        base_dir,
        pitches=good,
        order=LINE_ORDER,
        dedup=False,
        threshold=threshold,
    )
    return season_scores_table(s).select(
        "pitcher", "pitcher_name", "mean_abs_diff", "sq_diff", "mixingscore", "rank", "outof"
    )


def nightly_season_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The season's pitch table from nightly files, each in its latest delivery."""
    state = fresh_dir(spark, "nightly_season_load")
    return load_nightly_files(read_nightly_files(spark, base_dir), state)


def nightly_resend_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each resent nightly file changed: at-bats added, dropped or recorded differently."""
    state = fresh_dir(spark, "nightly_resend_changes")
    load_nightly_files(read_nightly_files(spark, base_dir), state)
    return resend_changes(spark, state)


def player_files_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The player directory from raw player files; bad lines go to a quarantine table."""
    return load_player_files(read_player_files(spark, base_dir), fresh_dir(spark, "player_files_load"))


def export_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the chart exports of earlier seasons; lists the files that can't be read."""
    return load_export_archive(read_export_files(spark, base_dir), fresh_dir(spark, "export_archive_load"))


def score_persistence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether published scores last from one season to the next."""
    exports = written_table(parse_exports(read_export_files(spark, base_dir)), "parsed_exports")
    return persistence.score_persistence(exports)


# -- exports and jobs ----------------------------------------------------------------------
def pitcher_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as one JSON object, then read the cells back from the file."""
    path = fresh_dir(spark, "pitcher_json_export") + "/allPitchers.json"
    return document_cells(jobs.export_documents(Season(spark, base_dir), path))


def export_key_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of an exported document file in file order, with their observed cell counts."""
    path = fresh_dir(spark, "export_key_listing") + "/allPitchers.json"
    back = jobs.export_documents(Season(spark, base_dir), path)
    observed = F.size(F.filter("allCounts", lambda c: c["pitches"].isNotNull()))
    return back.select("position", "doc_key", observed.cast("int").alias("n_observed"))


def season_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole scoring job; writes cells, scores and leaderboards and returns the scores."""
    return jobs.season_score_job(spark, base_dir, fresh_dir(spark, "season_score_job"))


def season_files_job(
    spark: SparkSession, base_dir: str, threshold: int = QUALIFY_THRESHOLD
) -> DataFrame:
    """The whole run from raw files to the viewer's score file; returns the cells read from it."""
    cells = jobs.season_files_job(
        read_nightly_files(spark, base_dir),
        read_player_files(spark, base_dir),
        base_dir,
        fresh_dir(spark, "season_files_job"),
        threshold,
    )
    first = ["doc_key", "cell", "position"]
    return cells.select(*first, *[c for c in cells.columns if c not in first])


def document_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole export job; writes and checks the viewer's JSON file and returns its cells."""
    return jobs.document_export_job(spark, base_dir, fresh_dir(spark, "document_export_job"))


def chart_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes heatmap corners, labels and tiles; returns the corners with names."""
    return jobs.chart_data_job(spark, base_dir, fresh_dir(spark, "chart_data_job"))


def pitcher_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every pitcher's game log: pitches, results, fastball speed and rest."""
    return jobs.game_log_job(spark, base_dir, fresh_dir(spark, "pitcher_game_log"))


def career_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pools the exports of earlier seasons into one career score file; returns its cells."""
    return jobs.career_export_job(read_export_files(spark, base_dir), fresh_dir(spark, "career_export_job"))


def player_directory_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the player directory and a review table of conflicting spellings."""
    return jobs.player_directory_load(spark, base_dir, fresh_dir(spark, "player_directory_load"))


def pitch_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the pitch log into a clean table month by month of load time, then replay the last
    month; replays and re-loads never duplicate a pitch."""
    target = fresh_dir(spark, "pitch_upsert_merge")
    raw = read_pitches(spark, base_dir)
    bounds = raw.agg(
        F.date_format(F.min("loaded_at"), "yyyy-MM").alias("lo"),
        F.date_format(F.max("loaded_at"), "yyyy-MM").alias("hi"),
    ).first()
    if bounds.lo is None:
        jobs.merge_pitch_batch(spark, raw, target, "empty")
        return jobs.read_merged_pitches(spark, target)
    months = _month_range(bounds.lo, bounds.hi)
    for m in [*months, months[-1]]:
        # Compared as plain timestamps, so that the scan skips the other months' row groups.
        start = F.lit(f"{m}-01").cast("timestamp")
        end = F.add_months(F.lit(f"{m}-01"), 1).cast("timestamp")
        batch = raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        jobs.merge_pitch_batch(spark, batch, target, m)
    return jobs.read_merged_pitches(spark, target)


def _month_range(lo: str, hi: str) -> list[str]:
    y, m = int(lo[:4]), int(lo[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= hi:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
