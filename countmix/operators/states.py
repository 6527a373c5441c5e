"""Rebuild the ball-strike count before and after every pitch, and pick the scorable pitches.

An at-bat is the pitches sharing ``(gid, ab_num)``, ordered by ``pitch_seq`` (ties by
``pitch_id``).

The count is a running total, so it is computed as a two-level prefix sum: each at-bat is cut into
pieces of ``PIECE_WIDTH`` consecutive ``pitch_seq`` values, running totals are taken within each
piece (the one exchange and sort of the pitches, partitioned by at-bat and piece), and each piece of
a long at-bat adds the totals of its earlier ones. Those are plain counts, combined before they are
exchanged, and only at-bats of several pieces have any, so the table joined is next to empty. An
at-bat key holding a huge share of the rows is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countmix.functions import MAX_BALLS, MAX_STRIKES
from countmix.operators.lookups import unique_lookup
from countmix.session import written_table

AT_BAT = ["gid", "ab_num"]


#: Pitch order within an at-bat for the scraped log; ``pitch_id`` breaks ties.
PITCH_ORDER = ["pitch_seq", "pitch_id"]

#: Pitch order for raw files, which have no order key: the line order of each file.
LINE_ORDER = ["file_name", "line_no"]

#: ``pitch_seq`` values (or lines) per piece of an at-bat.
PIECE_WIDTH = 1 << 12


def default_pieces(order: list[str]) -> list[Column]:
    """Piece expressions for the known orders: ranges of ``pitch_seq``, or of line numbers within
    a file; other orders keep each at-bat in one piece."""
    if order == PITCH_ORDER:
        return [F.expr(f"floor(pitch_seq / {PIECE_WIDTH})")]
    if order == LINE_ORDER:
        return [F.col("file_name"), F.floor(F.col("line_no") / PIECE_WIDTH)]
    return []


def in_pieces(
    pitches: DataFrame, order: list[str] | None = None, piece: list[Column] | None = None
) -> DataFrame:
    """Add ``_at_bat`` and ``_piece``, the keys by which an at-bat is spread over tasks.

    Both are structs, which compare as equal where the same parts are NULL: pitches that lack a game
    or at-bat number form an at-bat of their own.
    """
    piece = default_pieces(order or PITCH_ORDER) if piece is None else piece
    parts = [part.alias(f"k{i}") for i, part in enumerate(piece)] or [F.lit(0).alias("k0")]
    return pitches.withColumns({"_at_bat": F.struct(*AT_BAT), "_piece": F.struct(*parts)})


def find_long_games(
    pitches: DataFrame, order: list[str] | None = None, piece: list[Column] | None = None
) -> DataFrame:
    """``_long_gid``: the games with pitches in several pieces. No other game has an at-bat of several.

    The list takes one read of the game and order columns and is written, so that Spark knows how
    short it is.
    """
    pieces = in_pieces(pitches, order, piece).groupBy("gid").agg(F.count_distinct("_piece").alias("_pieces"))
    return written_table(pieces.where("_pieces > 1").select(F.col("gid").alias("_long_gid")), "long_games")


def in_long_games(by_piece: DataFrame, long_games: DataFrame | None) -> DataFrame:
    """The rows of ``by_piece``, a table aggregated by ``_at_bat`` and more, that belong to ``long_games``;
    all rows without such a list.

    Spark drops the pitches of other games before it aggregates if the list is small enough to broadcast.
    """
    if long_games is None:
        return by_piece
    return by_piece.join(long_games, F.col("_at_bat.gid").eqNullSafe(F.col("_long_gid")), "left_semi")


def _label(balls: str, strikes: str) -> str:
    """:func:`count_label` as SQL text."""
    return f"concat_ws('-', CAST({balls} AS STRING), CAST({strikes} AS STRING))"


def count_states(
    pitches: DataFrame,
    outcomes: DataFrame | None,
    order: list[str] | None = None,
    piece: list[Column] | None = None,
    long_games: DataFrame | None = None,
) -> DataFrame:
    """Every pitch with the count before it (``balls, strikes, count``) and after it.

    * ``next_balls`` / ``next_strikes``: balls (``type == 'B'``) and strikes (``type == 'S'``) so far,
      this pitch included, capped at 3 and 2; other or NULL types count as neither.
    * ``last``: the at-bat's final pitch; there ``next_count`` is the outcome class.
    * ``balls, strikes, count``: the previous pitch's values, ``0, 0, '0-0'`` on the first pitch.
      Since the previous pitch is never the last one, they equal the counts *excluding* this pitch.
    * Every pitch advances the count, whatever its code, and a pitcher change keeps it;
      ``prev_pitcher`` is the previous pitch's pitcher (NULL on the first pitch).

    ``pitches`` should hold one row per pitch (see :func:`dedup_pitches`); ``outcomes`` maps
    ``event`` to ``simple_event`` and is small; without it every ``simple_event`` is NULL. ``order`` lists the columns that order an at-bat's
    pitches (by default ``pitch_seq, pitch_id``; raw files use ``file_name, line_no``) and
    ``piece`` the expressions that cut an at-bat into ordered pieces; they must never decrease along
    ``order`` (by default :func:`default_pieces`). With ``long_games`` (see :func:`find_long_games`), only
    the pitches of those games are added up by piece.
    """
    order = order or PITCH_ORDER
    keys = ["_at_bat", "_piece"]
    sequence = ", ".join(f"`{column}`" for column in order)
    in_piece = f"PARTITION BY _at_bat, _piece ORDER BY {sequence}"
    to_date = f"OVER ({in_piece} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    if outcomes is None:
        with_outcome = pitches.withColumn("simple_event", F.lit(None).cast("string"))
    else:
        # One class per outcome, so Spark drops this join (and the ``event`` column) from every plan
        # that does not use ``simple_event``, such as the cell tallies.
        outcome_class = unique_lookup(outcomes, "event", ["simple_event"])
        with_outcome = pitches.join(outcome_class, on="event", how="left")
    windowed = in_pieces(with_outcome, order, piece).selectExpr(
        "*",
        f"sum(CASE WHEN type = 'B' THEN 1 ELSE 0 END) {to_date} AS _balls_in_piece",
        f"sum(CASE WHEN type = 'S' THEN 1 ELSE 0 END) {to_date} AS _strikes_in_piece",
        f"lead(1) OVER ({in_piece}) IS NULL AS _last_in_piece",
        f"lag(1) OVER ({in_piece}) IS NULL AS _first_in_piece",
        f"lag(pitcher) OVER ({in_piece}) AS _prev_in_piece",
    )
    keyed = in_pieces(pitches, order, piece)
    pieces = keyed.groupBy(*keys).agg(
        F.expr("count_if(type = 'B') AS _balls"), F.expr("count_if(type = 'S') AS _strikes")
    )
    by_piece = "PARTITION BY _at_bat ORDER BY _piece"
    before = f"OVER ({by_piece} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = in_long_games(pieces, long_games).selectExpr(
        *keys,
        f"coalesce(sum(_balls) {before}, 0) AS _balls_before",
        f"coalesce(sum(_strikes) {before}, 0) AS _strikes_before",
        f"lead(1) OVER ({by_piece}) IS NULL AS _last_piece",
        "count(*) OVER (PARTITION BY _at_bat) AS _pieces",
    ).where("_pieces > 1")
    # Who threw the last pitch of the piece before; dropped by Spark where nobody asks for it.
    pitchers = (
        keyed.join(offsets.select("_at_bat").distinct(), "_at_bat", "left_semi")
        .groupBy(*keys)
        .agg(F.expr(f"max_by(pitcher, struct({sequence})) AS _pitcher"))
        .selectExpr(*keys, f"lag(_pitcher) OVER ({by_piece}) AS _pitcher_before")
    )
    joined = windowed.join(offsets, keys, "left").join(pitchers, keys, "left")
    balls_to_date = "coalesce(_balls_before, 0) + _balls_in_piece"
    strikes_to_date = "coalesce(_strikes_before, 0) + _strikes_in_piece"
    last = "(_last_in_piece AND coalesce(_last_piece, true))"
    next_balls = f"CAST(least({balls_to_date}, {MAX_BALLS}) AS INT)"
    next_strikes = f"CAST(least({strikes_to_date}, {MAX_STRIKES}) AS INT)"
    # Without this pitch itself.
    balls = f"CAST(least({balls_to_date} - if(type = 'B', 1, 0), {MAX_BALLS}) AS INT)"
    strikes = f"CAST(least({strikes_to_date} - if(type = 'S', 1, 0), {MAX_STRIKES}) AS INT)"
    keep = [f"`{c}`" for c in with_outcome.columns if not c.startswith("_")]
    return joined.selectExpr(
        *keep,
        f"{last} AS last",
        "CASE WHEN _first_in_piece THEN _pitcher_before ELSE _prev_in_piece END AS prev_pitcher",
        f"{next_balls} AS next_balls",
        f"{next_strikes} AS next_strikes",
        f"{balls} AS balls",
        f"{strikes} AS strikes",
        f"{_label(balls, strikes)} AS `count`",
        f"CASE WHEN {last} THEN simple_event ELSE {_label(next_balls, next_strikes)} END AS next_count",
        f"{_label('b', 's')} AS final_count",
        "b_hand = p_throws AS hand_match",
    )


COUNT_STATE_COLUMNS = [
    "pitch_id", "gid", "ab_num", "pitch_seq", "pitcher", "pitch_type", "type", "balls",
    "strikes", "count", "next_balls", "next_strikes", "next_count", "last", "final_count",
    "hand_match",
]


def scorable(states: DataFrame, classes: DataFrame) -> DataFrame:
    """Pitches usable for scoring, with ``simple_pitch_type`` and ``fastball``.

    Drops NULL or unmapped codes and the ``UN`` and ``PO`` classes. Apply it only to
    :func:`count_states` output: the dropped pitches must still have advanced the count.
    """
    pitch_class = unique_lookup(classes, "pitch_type", ["simple_pitch_type", "fastball"])
    return states.join(pitch_class, on="pitch_type", how="inner").where(
        "simple_pitch_type NOT IN ('UN', 'PO')"
    )


ELIGIBLE_COLUMNS = [
    "pitch_id", "pitcher", "pitcher_name", "count", "balls", "strikes", "p_throws",
    "hand_match", "pitch_type", "type", "fastball", "simple_pitch_type",
]
