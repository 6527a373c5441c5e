"""The season's scoring plan: raw tables in, every intermediate table as a lazy DataFrame.

``Season`` reads the raw pitch log, lookups and player list under one folder and exposes each
stage of the computation as a property. Two stages run as soon as something asks for them, because
several others read them: ``clean_log`` writes the deduplicated log and ``tallies`` checkpoints the
cells. All others are lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countmix.operators.atbats import at_bat_ends
from countmix.operators.dedup import dedup_pitches
from countmix.operators.documents import (
    count_grid,
    offspeed_grid,
    pitcher_documents,
    pitcher_roster,
)
from countmix.operators.lookups import name_of, player_directory
from countmix.operators.rates import cell_tallies, count_rates, league_count_frequency, total_tallies
from countmix.operators.scores import (
    count_deviations,
    predictivity_scores,
    qualified_cells,
    score_ranking,
)
from countmix.operators.states import count_states, find_long_games, scorable
from countmix.session import checkpointed, small_scans, written_table
from countmix.sources.tables import (
    read_outcome_codes,
    read_pitch_codes,
    read_pitches,
    read_players,
)

QUALIFY_THRESHOLD = 1500
REPERTOIRE_SHARE = 0.1


class Season:
    """Lazy scoring stages over the tables in ``base_dir``.

    ``pitches`` replaces the pitch log read from ``base_dir`` (for example pitches parsed from raw
    files); ``order`` gives the at-bat order columns and ``dedup=False`` keeps repeated rows.
    ``directory`` (``id, name``) replaces the player list in ``base_dir``. ``outcomes=False`` scores a
    log without an outcome lookup. ``collation`` orders the roster (see :func:`pitcher_roster`).
    ``list_long_games`` looks for games with long at-bats first, so that no others are searched for them:
    one more small job, worth it for a log of many games. ``groups`` names expressions over the scorable
    pitches by which ``group_tallies`` are kept apart, for reports that score parts of the season too.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        threshold: int = QUALIFY_THRESHOLD,
        min_share: float = REPERTOIRE_SHARE,
        pitches: DataFrame | None = None,
        order: list[str] | None = None,
        dedup: bool = True,
        piece: list | None = None,
        directory: DataFrame | None = None,
        outcomes: bool = True,
        collation: str | None = None,
        list_long_games: bool = False,
        groups: dict[str, Column] | None = None,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.threshold = threshold
        self.min_share = min_share
        self._pitches = pitches
        self.order = order
        self.piece = piece
        self.dedup = dedup
        self._directory = directory
        self.has_outcomes = outcomes
        self.collation = collation
        self.list_long_games = list_long_games
        self.groups = groups or {}

    # -- inputs ------------------------------------------------------------------------------
    @cached_property
    def raw_pitches(self) -> DataFrame:
        return self._pitches if self._pitches is not None else read_pitches(self.spark, self.base_dir)

    @cached_property
    def pitches(self) -> DataFrame:
        """One row per pitch id, its earliest load (or the given rows as they are)."""
        return dedup_pitches(self.raw_pitches) if self.dedup else self.raw_pitches

    @cached_property
    def outcomes(self) -> DataFrame | None:
        """Outcome lookup; Spark broadcasts it when its file statistics are under the broadcast
        threshold and shuffles otherwise."""
        return read_outcome_codes(self.spark, self.base_dir) if self.has_outcomes else None

    @cached_property
    def classes(self) -> DataFrame:
        return read_pitch_codes(self.spark, self.base_dir)

    @cached_property
    def players(self) -> DataFrame:
        return read_players(self.spark, self.base_dir)

    @cached_property
    def directory(self) -> DataFrame:
        return self._directory if self._directory is not None else player_directory(self.players)

    @cached_property
    def written_directory(self) -> DataFrame:
        """The directory as a table of known size, for joins with single pitches: it is broadcast
        if small, and otherwise Spark can split a pitcher who threw a large share of them."""
        return written_table(self.directory, "directory")

    # -- pitch level -------------------------------------------------------------------------
    @cached_property
    def clean_log(self) -> DataFrame:
        """The deduplicated log without its long texts, written once.

        Rebuilding the counts reads the pitches twice, once for the running totals and once for
        those of whole pieces; both then read this table instead of the raw log.
        """
        if not self.dedup:
            return self.pitches
        with small_scans(self.spark):
            return written_table(self.pitches.drop("des", "tfs", "start_speed"), "clean_log")

    @cached_property
    def long_games(self) -> DataFrame | None:
        """The games in which an at-bat can have several pieces, if they are to be listed."""
        return find_long_games(self.clean_log, self.order, self.piece) if self.list_long_games else None

    @cached_property
    def states(self) -> DataFrame:
        return count_states(self.clean_log, self.outcomes, self.order, self.piece, self.long_games)

    @cached_property
    def ends(self) -> DataFrame:
        """How each at-bat ended, and between whom; needs no rebuilt counts."""
        return at_bat_ends(self.clean_log, self.outcomes)

    @cached_property
    def eligible(self) -> DataFrame:
        """Scorable pitches, without names (names are joined after aggregating)."""
        return scorable(self.states, self.classes)

    # -- cell level --------------------------------------------------------------------------
    @cached_property
    def group_tallies(self) -> DataFrame:
        """Cell tallies of each of the ``groups`` apart, checkpointed as ``tallies`` are."""
        return checkpointed(cell_tallies(self.eligible.withColumns(self.groups), list(self.groups)))

    @cached_property
    def tallies(self) -> DataFrame:
        """Cell tallies, the boundary between pitch-level and pitcher-level work.

        Every later stage reads them several times (league weights, qualification, ranks, names),
        so they are checkpointed to the shared checkpoint folder: the pitch-level shuffles run once,
        and a lost executor after this point never sends Spark back to the raw pitches. At most
        12 rows per pitcher are written. With ``groups``, the tallies of the groups are added up instead.
        """
        if self.groups:
            return total_tallies(self.group_tallies)
        return checkpointed(cell_tallies(self.eligible))

    @cached_property
    def rates(self) -> DataFrame:
        return name_of(count_rates(self.tallies), self.directory, "pitcher", "pitcher_name")

    @cached_property
    def league(self) -> DataFrame:
        return league_count_frequency(self.tallies)

    @cached_property
    def cells(self) -> DataFrame:
        """Qualified cells with all deviation terms (no names)."""
        return qualified_cells(self.tallies, self.league, self.threshold, self.min_share)

    @cached_property
    def deviations(self) -> DataFrame:
        return count_deviations(self.cells, self.directory)

    # -- pitcher level -----------------------------------------------------------------------
    @cached_property
    def scores(self) -> DataFrame:
        return predictivity_scores(self.cells, self.directory)

    @cached_property
    def ranking(self) -> DataFrame:
        return score_ranking(self.scores)

    @cached_property
    def grid(self) -> DataFrame:
        return count_grid(self.spark)

    @cached_property
    def grid_cells(self) -> DataFrame:
        return offspeed_grid(self.deviations, self.ranking, self.grid)

    @cached_property
    def roster(self) -> DataFrame:
        return pitcher_roster(self.ranking, self.directory, self.collation)

    @cached_property
    def documents(self) -> DataFrame:
        return pitcher_documents(self.roster, self.grid_cells)


def season_scores_table(season: Season) -> DataFrame:
    """The score table: scores, published score, rank and field size per qualified pitcher."""
    return season.scores.join(
        season.ranking.select("pitcher", "rank", "outof"), on="pitcher", how="inner"
    ).select(
        "pitcher", "pitcher_name", "mean_abs_diff", "sq_diff",
        F.col("mean_abs_diff_2").alias("mixingscore"), "ff_p_total", "diffs", "rank", "outof",
    )
