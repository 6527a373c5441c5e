"""Reference SQL (DuckDB dialect) stating what each report returns, over views named after the raw
tables (``pitches``, ``players``, ``outcome_codes``, ``pitch_codes``).

These are the specifications the tests compare the Spark plans against; they are written for
clarity on small data, not for speed. Shared steps are fragments composed into the statements.
"""

# One row per pitch id: its earliest load.
DEDUPED_PITCHES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pitch_id ORDER BY loaded_at) AS _rn FROM pitches
) WHERE _rn = 1
"""

# One display name per player id: the smallest "FIRSTNAME LASTNAME" candidate.
PLAYER_DIRECTORY_SQL = """
SELECT CAST(MLBID AS BIGINT) AS id,
       min(CASE WHEN FIRSTNAME IS NULL AND LASTNAME IS NULL THEN NULL
                ELSE concat_ws(' ', FIRSTNAME, LASTNAME) END) AS name
FROM players WHERE MLBID IS NOT NULL GROUP BY MLBID
"""

# The count before and after every pitch of each at-bat.
COUNT_STATES_SQL = f"""
WITH d AS ({DEDUPED_PITCHES_SQL}),
r AS (
  SELECT d.*, o.simple_event,
    sum(CASE WHEN d."type" = 'B' THEN 1 ELSE 0 END) OVER w AS _bt,
    sum(CASE WHEN d."type" = 'S' THEN 1 ELSE 0 END) OVER w AS _st,
    (lead(1) OVER (PARTITION BY gid, ab_num ORDER BY pitch_seq, pitch_id)) IS NULL AS "last",
    lag(pitcher) OVER (PARTITION BY gid, ab_num ORDER BY pitch_seq, pitch_id) AS prev_pitcher
  FROM d LEFT JOIN outcome_codes o ON d.event = o.event
  WINDOW w AS (PARTITION BY gid, ab_num ORDER BY pitch_seq, pitch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT r.*,
    CAST(least(_bt, 3) AS INT) AS next_balls,
    CAST(least(_st, 2) AS INT) AS next_strikes,
    CAST(least(_bt - CASE WHEN "type" = 'B' THEN 1 ELSE 0 END, 3) AS INT) AS balls,
    CAST(least(_st - CASE WHEN "type" = 'S' THEN 1 ELSE 0 END, 2) AS INT) AS strikes
  FROM r
)
SELECT pitch_id, gid, ab_num, pitch_seq, pitcher, pitch_type, "type", balls, strikes,
  balls || '-' || strikes AS "count", next_balls, next_strikes,
  CASE WHEN "last" THEN simple_event ELSE next_balls || '-' || next_strikes END AS next_count,
  "last", b || '-' || s AS final_count, b_hand = p_throws AS hand_match,
  event, simple_event, prev_pitcher, b_hand, p_throws
FROM s
"""

_STATES = f"({COUNT_STATES_SQL})"

# Scorable pitches: count rebuilt first, then unknown, pitchout and unmapped codes dropped.
ELIGIBLE_SQL = f"""
SELECT s.*, c.simple_pitch_type, c.fastball
FROM {_STATES} s JOIN pitch_codes c ON s.pitch_type = c.pitch_type
WHERE c.simple_pitch_type NOT IN ('UN', 'PO')
"""

_TALLIES = f"""
SELECT pitcher, "count", balls, strikes, count(*) AS num_count,
  count_if(fastball = 'F') AS n_fast,
  count_if(simple_pitch_type = 'SI') AS n_si, count_if(simple_pitch_type = 'FT') AS n_ft,
  count_if(simple_pitch_type = 'FS') AS n_fs, count_if(simple_pitch_type = 'FC') AS n_fc,
  count_if(simple_pitch_type = 'FF') AS n_ff
FROM ({ELIGIBLE_SQL}) GROUP BY pitcher, "count", balls, strikes
"""

# Each count's share of all scorable pitches league-wide.
LEAGUE_COUNT_FREQUENCY_SQL = f"""
SELECT "count", CAST(sum(num_count) AS BIGINT) AS total,
  sum(num_count) / sum(sum(num_count)) OVER () AS freq
FROM ({_TALLIES}) GROUP BY "count"
"""

_CELLS = f"""
WITH t AS ({_TALLIES}), l AS ({LEAGUE_COUNT_FREQUENCY_SQL}),
c0 AS (
  SELECT t.*, l.freq, n_fast / num_count AS ff_p,
    sum(num_count) OVER w AS num_total,
    sum(n_fast) OVER w / sum(num_count) OVER w AS ff_p_total,
    sum(n_fast / num_count * l.freq) OVER w AS ff_p_total_adj,
    CAST((sum(n_si) OVER w / sum(num_count) OVER w > 0.1) AS INT)
    + CAST((sum(n_ft) OVER w / sum(num_count) OVER w > 0.1) AS INT)
    + CAST((sum(n_fs) OVER w / sum(num_count) OVER w > 0.1) AS INT)
    + CAST((sum(n_fc) OVER w / sum(num_count) OVER w > 0.1) AS INT)
    + CAST((sum(n_ff) OVER w / sum(num_count) OVER w > 0.1) AS INT) AS diffs
  FROM t LEFT JOIN l ON t."count" = l."count"
  WINDOW w AS (PARTITION BY pitcher)
)
SELECT *, ff_p - ff_p_total_adj AS ff_p_diff,
  abs(ff_p - ff_p_total_adj) * num_count AS weighted_diff,
  abs(ff_p - ff_p_total_adj) * freq AS weighted_diff_2,
  pow(ff_p - ff_p_total_adj, 2) * num_count AS sq_diff
FROM c0 WHERE num_total > 1500
"""

# Fastball share and volume per observed (pitcher, count) cell.
COUNT_RATES_SQL = f"""
SELECT t.pitcher, d.name AS pitcher_name, t."count", t.balls, t.strikes,
  t.n_fast / t.num_count AS ff_p, CAST(t.num_count AS BIGINT) AS num_count
FROM ({_TALLIES}) t LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON t.pitcher = d.id
"""

# Repertoire flags, scorable volume and overall fastball share per pitcher.
PITCHER_REPERTOIRE_SQL = f"""
WITH p AS (
  SELECT pitcher, sum(num_count) AS n, sum(n_fast) AS f, sum(n_si) AS si, sum(n_ft) AS ft,
    sum(n_fs) AS fs, sum(n_fc) AS fc, sum(n_ff) AS ff
  FROM ({_TALLIES}) GROUP BY pitcher
)
SELECT pitcher, d.name AS pitcher_name, si / n > 0.1 AS sinker, ft / n > 0.1 AS twoseam,
  fs / n > 0.1 AS sinkfast, fc / n > 0.1 AS cutter, ff / n > 0.1 AS fourseam,
  CAST((si / n > 0.1)::INT + (ft / n > 0.1)::INT + (fs / n > 0.1)::INT + (fc / n > 0.1)::INT
       + (ff / n > 0.1)::INT AS INT) AS diffs,
  CAST(n AS BIGINT) AS num_total, f / n AS ff_p_total
FROM p LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON p.pitcher = d.id
"""

# Qualified cells against the league-standardized share, with the weighted deviation terms.
COUNT_DEVIATIONS_SQL = f"""
SELECT c.pitcher, d.name AS pitcher_name, c."count", c.balls, c.strikes,
  CAST(c.num_count AS BIGINT) AS num_count, c.ff_p, c.ff_p_total, c.freq, c.ff_p_total_adj,
  c.ff_p_diff, c.weighted_diff, c.weighted_diff_2, c.sq_diff
FROM ({_CELLS}) c LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON c.pitcher = d.id
"""

# The three count-dependence scores per qualified pitcher.
PREDICTIVITY_SCORES_SQL = f"""
SELECT c.pitcher, d.name AS pitcher_name,
  sum(weighted_diff) / sum(num_count) AS mean_abs_diff,
  sum(sq_diff) / sum(num_count) AS sq_diff,
  sum(weighted_diff_2) AS mean_abs_diff_2,
  max(ff_p_total) AS ff_p_total, CAST(max(diffs) AS INT) AS diffs
FROM ({_CELLS}) c LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON c.pitcher = d.id
GROUP BY c.pitcher, d.name
"""

# Published score, rank (ties on the score rounded to 12 decimals) and field size.
SCORE_RANKING_SQL = f"""
SELECT pitcher, mean_abs_diff_2 AS mixingscore,
  CAST(rank() OVER (ORDER BY round(mean_abs_diff_2, 12) DESC) AS INT) AS rank,
  CAST(count(*) OVER () AS BIGINT) AS outof
FROM ({PREDICTIVITY_SCORES_SQL})
"""


def _board(direction: str) -> str:
    parts = []
    for metric in ("sq_diff", "mean_abs_diff", "mean_abs_diff_2"):
        parts.append(
            f"""SELECT * FROM (
  SELECT '{metric}' AS metric,
    CAST(row_number() OVER (ORDER BY round({metric}, 12) {direction}, pitcher) AS INT) AS position,
    pitcher, pitcher_name, {metric} AS value
  FROM ({PREDICTIVITY_SCORES_SQL})
) WHERE position <= 10"""
        )
    return "\nUNION ALL\n".join(parts)


# The ten highest pitchers on each of the three scores.
LEADERBOARD_TOP_SQL = _board("DESC")
# The ten lowest pitchers on each of the three scores.
LEADERBOARD_BOTTOM_SQL = _board("ASC")

# Fastball share in 3-0 against the unadjusted overall share, qualified pitchers.
COUNT_VS_OVERALL_SQL = f"""
SELECT pitcher, pitcher_name, "count", ff_p_total, ff_p, ff_p - ff_p_total AS gap, num_count
FROM ({COUNT_DEVIATIONS_SQL}) WHERE "count" = '3-0'
"""

# Qualified cells with offspeed share, volume, score, rank and chart position.
OFFSPEED_GRID_SQL = f"""
SELECT c.pitcher, c.pitcher_name, c."count", 1 - c.ff_p AS offspeed, c.num_count AS pitches,
  r.mixingscore, r.rank, r.outof,
  CAST(150 + 100 * c.strikes AS INT) AS xpos, CAST(450 - 100 * c.balls AS INT) AS ypos
FROM ({COUNT_DEVIATIONS_SQL}) c LEFT JOIN ({SCORE_RANKING_SQL}) r ON c.pitcher = r.pitcher
"""

# One row per qualified pitcher with the offspeed share of each count as a column.
OFFSPEED_PROFILE_WIDE_SQL = (
    "SELECT pitcher, max(pitcher_name) AS pitcher_name, "
    + ", ".join(
        f"max(CASE WHEN \"count\" = '{b}-{s}' THEN offspeed END) AS c_{b}_{s}"
        for b in range(4)
        for s in range(3)
    )
    + f" FROM ({OFFSPEED_GRID_SQL}) GROUP BY pitcher"
)

# Named qualified pitchers in export order (binary name order, then id).
PITCHER_ROSTER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d.name, r.pitcher) AS INT) AS position,
  r.pitcher, d.name AS pitcher_name
FROM ({SCORE_RANKING_SQL}) r JOIN ({PLAYER_DIRECTORY_SQL}) d ON r.pitcher = d.id
WHERE d.name IS NOT NULL
"""

# All qualified cells of the pitchers bearing the first roster name.
PITCHER_LOOKUP_SQL = f"""
SELECT * FROM ({OFFSPEED_GRID_SQL})
WHERE pitcher_name = (SELECT pitcher_name FROM ({PITCHER_ROSTER_SQL}) WHERE position = 1)
"""

_DOC_KEYS = f"""
SELECT r.*, CASE WHEN count(*) OVER (PARTITION BY pitcher_name) > 1
                 THEN pitcher_name || ' (' || pitcher || ')' ELSE pitcher_name END AS doc_key
FROM ({PITCHER_ROSTER_SQL}) r
"""

# One row per (document, cell 1-12): observed cells in binary count order, then padding.
DOCUMENT_CELLS_SQL = f"""
WITH k AS ({_DOC_KEYS}),
g AS (
  SELECT *, row_number() OVER (PARTITION BY pitcher ORDER BY "count") AS cell
  FROM ({OFFSPEED_GRID_SQL})
),
s AS (SELECT DISTINCT pitcher, mixingscore, rank, outof FROM g),
slots AS (SELECT k.pitcher, k.doc_key, c.cell FROM k, range(1, 13) AS c(cell))
SELECT slots.doc_key, CAST(slots.cell AS INT) AS cell, g.xpos, g.ypos,
  100 AS width, 100 AS height, g.offspeed AS num, CAST(g.pitches AS BIGINT) AS pitches,
  s.mixingscore, s.rank, s.outof
FROM slots JOIN s ON slots.pitcher = s.pitcher
LEFT JOIN g ON g.pitcher = slots.pitcher AND g.cell = slots.cell
"""

# Keys of the export in file order with their number of observed cells.
EXPORT_KEY_LISTING_SQL = f"""
SELECT k.position, k.doc_key, CAST(count(g.pitcher) AS INT) AS n_observed
FROM ({_DOC_KEYS}) k LEFT JOIN ({OFFSPEED_GRID_SQL}) g ON g.pitcher = k.pitcher
GROUP BY k.position, k.doc_key
"""

# Viewer tiles: rectangle, fill and labels per observed document cell.
HEATMAP_TILES_SQL = f"""
SELECT doc_key, cell AS count_index, CAST(xpos - width / 2 AS INT) AS x,
  CAST(ypos - height / 2 AS INT) AS y,
  '#ff' || lower(lpad(to_hex(CAST(CASE WHEN num <= 0.5 THEN round(255 - 90 * num / 0.5)
                                    ELSE round(165 - 165 * (num - 0.5) / 0.5) END AS INT)), 2, '0'))
  || '00' AS fill,
  CAST(CAST(round(100 * num) AS BIGINT) AS VARCHAR) || '%' AS share_text,
  '(' || pitches || ' pitches)' AS volume_text
FROM ({DOCUMENT_CELLS_SQL}) WHERE pitches IS NOT NULL
"""

# Viewer headline per document.
PITCHER_HEADLINES_SQL = f"""
SELECT DISTINCT doc_key, doc_key AS title,
  'Pitcher Count Predictivity Score: ' || printf('%.3f', round(mixingscore, 3)) AS score_text,
  'Rank ' || rank || '/' || outof AS rank_text
FROM ({DOCUMENT_CELLS_SQL})
"""

# Four polygon corners per qualified cell.
HEATMAP_CORNERS_SQL = f"""
SELECT pitcher, "count", CAST(p AS INT) AS point_ind,
  CAST(CASE WHEN p <= 2 THEN strikes ELSE strikes + 1 END AS INT) AS x,
  CAST(CASE WHEN p IN (2, 3) THEN balls ELSE balls + 1 END AS INT) AS y,
  1 - ff_p AS offspeed
FROM ({COUNT_DEVIATIONS_SQL}), range(1, 5) AS r(p)
"""

# Offspeed percent (half to even) and volume labels per qualified cell.
HEATMAP_LABELS_SQL = f"""
SELECT pitcher, "count", 'share' AS kind, strikes + 0.5::DOUBLE AS x, balls + 0.65::DOUBLE AS y,
  CAST(CAST(round_even(100 - ff_p * 100, 0) AS BIGINT) AS VARCHAR) || '%' AS txt
FROM ({COUNT_DEVIATIONS_SQL})
UNION ALL
SELECT pitcher, "count", 'volume', strikes + 0.5::DOUBLE, balls + 0.35::DOUBLE,
  '(' || num_count || ' pitches)'
FROM ({COUNT_DEVIATIONS_SQL})
"""

# Each pitch with outcome class, pitch class and batter and pitcher names.
ENRICHED_PITCHES_SQL = f"""
WITH d AS ({DEDUPED_PITCHES_SQL}), n AS ({PLAYER_DIRECTORY_SQL})
SELECT d.pitch_id, d.gid, d.ab_num, d.pitch_seq, d.pitcher, d.batter, d.event, d.pitch_type,
  d."type", o.simple_event, c.simple_pitch_type, c.fastball, nb.name AS batter_name,
  np.name AS pitcher_name
FROM d LEFT JOIN outcome_codes o ON d.event = o.event
LEFT JOIN pitch_codes c ON d.pitch_type = c.pitch_type
LEFT JOIN n nb ON d.batter = nb.id LEFT JOIN n np ON d.pitcher = np.id
"""

# Scorable pitches with the pitcher's name.
ELIGIBLE_PITCHES_SQL = f"""
SELECT e.pitch_id, e.pitcher, n.name AS pitcher_name, e."count", e.balls, e.strikes, e.p_throws,
  e.hand_match, e.pitch_type, e."type", e.fastball, e.simple_pitch_type
FROM ({ELIGIBLE_SQL}) e LEFT JOIN ({PLAYER_DIRECTORY_SQL}) n ON e.pitcher = n.id
"""

# Raw codes each pitcher threw more than 150 times, before any filter.
FREQUENT_PITCH_TYPES_SQL = f"""
SELECT pitcher, pitch_type, count(*) AS n FROM ({DEDUPED_PITCHES_SQL})
WHERE pitch_type IS NOT NULL GROUP BY pitcher, pitch_type HAVING count(*) > 150
"""

# Share of each simplified type per pitcher and count.
PITCH_MIX_BY_COUNT_SQL = f"""
SELECT pitcher, "count", simple_pitch_type, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY pitcher, "count") AS share
FROM ({ELIGIBLE_SQL}) GROUP BY pitcher, "count", simple_pitch_type
"""

# League fastball share per count and throwing hand.
LEAGUE_RATE_BY_COUNT_SQL = f"""
SELECT "count", p_throws, count(*) AS n, count_if(fastball = 'F') / count(*) AS ff_rate
FROM ({ELIGIBLE_SQL}) GROUP BY "count", p_throws
"""

# One row per at-bat with its pitch count, pitchers, outcome and final-count check.
AT_BAT_SUMMARY_SQL = f"""
SELECT gid, ab_num, count(*) AS n_pitches,
  arg_min(pitcher, (pitch_seq, pitch_id)) AS first_pitcher,
  arg_max(pitcher, (pitch_seq, pitch_id)) AS last_pitcher,
  count(DISTINCT pitcher) AS n_pitchers,
  max(CASE WHEN "last" THEN event END) AS event,
  max(CASE WHEN "last" THEN simple_event END) AS simple_event,
  max(CASE WHEN "last" THEN "count" END) AS last_count,
  max(CASE WHEN "last" THEN final_count END) AS final_count,
  coalesce(max(CASE WHEN "last" THEN "count" END) = max(CASE WHEN "last" THEN final_count END),
           false) AS consistent
FROM {_STATES} GROUP BY gid, ab_num
"""

# Pitcher changes within an at-bat with the inherited count.
PITCHER_CHANGE_AT_BATS_SQL = f"""
SELECT gid, ab_num, pitch_seq, prev_pitcher AS from_pitcher, pitcher AS to_pitcher,
  "count" AS inherited_count
FROM {_STATES} WHERE prev_pitcher IS NOT NULL AND prev_pitcher <> pitcher
"""

# How often each count leads to each next state.
COUNT_TRANSITIONS_SQL = f"""
SELECT "count", next_count, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY "count") AS share
FROM {_STATES} GROUP BY "count", next_count
"""

# Outcome classes by the count before the final pitch.
OUTCOME_BY_COUNT_SQL = f"""
SELECT "count", simple_event, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY "count") AS share
FROM {_STATES} WHERE "last" GROUP BY "count", simple_event
"""

# Own share of pitches per count beside the league share.
OWN_COUNT_MIX_SQL = f"""
SELECT pitcher, "count", num_count / sum(num_count) OVER (PARTITION BY pitcher) AS own_share,
  freq, num_count / sum(num_count) OVER (PARTITION BY pitcher) - freq AS excess
FROM ({_CELLS})
"""

# Published score summarized by number of fastball types.
SCORE_BY_REPERTOIRE_SQL = f"""
SELECT diffs, count(*) AS pitchers, avg(mean_abs_diff_2) AS mean_score,
  avg(ff_p_total) AS mean_ff_p_total, min(mean_abs_diff_2) AS min_score,
  max(mean_abs_diff_2) AS max_score
FROM ({PREDICTIVITY_SCORES_SQL}) GROUP BY diffs
"""

# Correlation of each pair of scores.
SCORE_AGREEMENT_SQL = f"""
WITH s AS ({PREDICTIVITY_SCORES_SQL})
SELECT 'mean_abs_diff' AS a, 'mean_abs_diff_2' AS b, count(*) AS pitchers,
  CASE WHEN count(*) >= 2 AND stddev_samp(mean_abs_diff) > 0 AND stddev_samp(mean_abs_diff_2) > 0
       THEN corr(mean_abs_diff, mean_abs_diff_2) END AS pearson FROM s
UNION ALL
SELECT 'mean_abs_diff', 'sq_diff', count(*),
  CASE WHEN count(*) >= 2 AND stddev_samp(mean_abs_diff) > 0 AND stddev_samp(sq_diff) > 0
       THEN corr(mean_abs_diff, sq_diff) END FROM s
UNION ALL
SELECT 'mean_abs_diff_2', 'sq_diff', count(*),
  CASE WHEN count(*) >= 2 AND stddev_samp(mean_abs_diff_2) > 0 AND stddev_samp(sq_diff) > 0
       THEN corr(mean_abs_diff_2, sq_diff) END FROM s
"""

# Qualified pitchers the export drops or must disambiguate.
EXPORT_GAPS_SQL = f"""
WITH r AS (
  SELECT r.pitcher, d.name AS pitcher_name, r.rank
  FROM ({SCORE_RANKING_SQL}) r LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON r.pitcher = d.id
), h AS (SELECT pitcher_name, count(*) AS k FROM r WHERE pitcher_name IS NOT NULL GROUP BY 1)
SELECT r.pitcher, r.pitcher_name, r.rank,
  CASE WHEN r.pitcher_name IS NULL THEN 'unnamed' ELSE 'collision' END AS issue
FROM r LEFT JOIN h ON r.pitcher_name = h.pitcher_name
WHERE r.pitcher_name IS NULL OR h.k > 1
"""


def _grouped_scores(tallies_sql: str, group: str) -> str:
    """Published score per (group, pitcher) with each group's own league weights."""
    return f"""
WITH t AS ({tallies_sql}),
l AS (SELECT {group}, "count", sum(num_count) / sum(sum(num_count)) OVER (PARTITION BY {group}) AS freq
      FROM t GROUP BY {group}, "count"),
c AS (SELECT t.*, l.freq, n_fast / num_count AS ff_p,
        sum(n_fast / num_count * l.freq) OVER (PARTITION BY t.{group}, pitcher) AS adj
      FROM t JOIN l ON t.{group} = l.{group} AND t."count" = l."count")
SELECT {group}, pitcher, sum(abs(ff_p - adj) * freq) AS mixingscore, sum(num_count) AS num_total
FROM c GROUP BY {group}, pitcher
"""


# Published score within same-hand and opposite-hand matchups.
PLATOON_SCORES_SQL = f"""
SELECT hand_match, pitcher, mixingscore, CAST(num_total AS BIGINT) AS num_total FROM (
{_grouped_scores(f'SELECT hand_match, pitcher, "count", count(*) AS num_count, count_if(fastball = \'F\') AS n_fast FROM ({ELIGIBLE_SQL}) WHERE hand_match IS NOT NULL GROUP BY ALL', 'hand_match')}
) WHERE num_total > 1500
"""

# Published score on odd and on even at-bats, for pitchers qualified on all data.
SPLIT_HALF_SCORES_SQL = f"""
WITH h AS (
{_grouped_scores(f'SELECT CASE WHEN ab_num % 2 = 1 THEN \'odd\' ELSE \'even\' END AS half, pitcher, "count", count(*) AS num_count, count_if(fastball = \'F\') AS n_fast FROM ({ELIGIBLE_SQL}) GROUP BY ALL', 'half')}
)
SELECT r.pitcher, max(CASE WHEN h.half = 'odd' THEN h.mixingscore END) AS score_odd,
  max(CASE WHEN h.half = 'even' THEN h.mixingscore END) AS score_even
FROM ({SCORE_RANKING_SQL}) r LEFT JOIN h ON r.pitcher = h.pitcher GROUP BY r.pitcher
"""

# Qualified pitchers and leader per threshold.
THRESHOLD_SENSITIVITY_SQL = f"""
WITH s AS (
{_grouped_scores(f'SELECT 0 AS g, pitcher, "count", num_count, n_fast FROM ({_TALLIES})', 'g')}
), th AS (SELECT * FROM (VALUES (500), (1000), (1500), (2000), (3000)) v(threshold)),
q AS (
  SELECT th.threshold, s.pitcher, s.mixingscore,
    row_number() OVER (PARTITION BY th.threshold ORDER BY round(s.mixingscore, 12) DESC, s.pitcher) AS o
  FROM th JOIN s ON s.num_total > th.threshold
)
SELECT CAST(th.threshold AS BIGINT) AS threshold,
  CAST((SELECT count(*) FROM q WHERE q.threshold = th.threshold) AS BIGINT) AS qualified,
  (SELECT pitcher FROM q WHERE q.threshold = th.threshold AND o = 1) AS leader,
  (SELECT mixingscore FROM q WHERE q.threshold = th.threshold AND o = 1) AS leader_score
FROM th
"""

# Scores and ranks as of the end of each month, from games on or before the date.
SEASON_TO_DATE_SCORES_SQL = f"""
WITH e AS (SELECT *, strptime(substr(gid, 5, 10), '%Y_%m_%d')::DATE AS gd FROM ({ELIGIBLE_SQL})),
a AS (SELECT * FROM (VALUES (DATE '2016-03-31'), (DATE '2016-04-30'), (DATE '2016-05-31'),
       (DATE '2016-06-30'), (DATE '2016-07-31'), (DATE '2016-08-31'), (DATE '2016-09-30'),
       (DATE '2016-10-31')) v(as_of)),
s AS (
{_grouped_scores('SELECT a.as_of, e.pitcher, e."count", count(*) AS num_count, count_if(e.fastball = \'F\') AS n_fast FROM e JOIN a ON e.gd <= a.as_of GROUP BY ALL', 'as_of')}
)
SELECT as_of, pitcher, mixingscore,
  CAST(rank() OVER (PARTITION BY as_of ORDER BY round(mixingscore, 12) DESC) AS INT) AS rank,
  CAST(count(*) OVER (PARTITION BY as_of) AS BIGINT) AS outof
FROM s WHERE num_total > 1500
"""

# Data-quality checks on the raw log.
PITCH_LOG_QUALITY_SQL = f"""
WITH d AS ({DEDUPED_PITCHES_SQL}),
k AS (SELECT d.*, o.event IS NOT NULL AS ke, c.pitch_type IS NOT NULL AS kc FROM d
      LEFT JOIN outcome_codes o ON d.event = o.event LEFT JOIN pitch_codes c ON d.pitch_type = c.pitch_type)
SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM pitches
UNION ALL SELECT 'distinct_pitches', count(*) FROM d
UNION ALL SELECT 'copies', (SELECT count(*) FROM pitches) - (SELECT count(*) FROM d)
UNION ALL SELECT 'null_type', count_if("type" IS NULL) FROM d
UNION ALL SELECT 'null_event', count_if(event IS NULL) FROM d
UNION ALL SELECT 'null_pitch_type', count_if(pitch_type IS NULL) FROM d
UNION ALL SELECT 'null_tfs', count_if(tfs IS NULL) FROM d
UNION ALL SELECT 'unmapped_event', count_if(event IS NOT NULL AND NOT ke) FROM k
UNION ALL SELECT 'unmapped_pitch_type', count_if(pitch_type IS NOT NULL AND NOT kc) FROM k
UNION ALL SELECT 'duplicate_seq', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM d GROUP BY gid, ab_num, pitch_seq HAVING count(*) > 1)
UNION ALL SELECT 'late_rows', count_if(loaded_at > tfs + INTERVAL 24 HOURS) FROM d
"""

# Directory plus repeated-row count and spelling conflicts per id.
PLAYER_DIRECTORY_LOAD_SQL = """
WITH c AS (SELECT MLBID AS id, CASE WHEN FIRSTNAME IS NULL AND LASTNAME IS NULL THEN NULL
                 ELSE concat_ws(' ', FIRSTNAME, LASTNAME) END AS name
           FROM players WHERE MLBID IS NOT NULL)
SELECT CAST(id AS BIGINT) AS id, min(name) AS name, count(*) AS n_rows,
  coalesce(min(name) <> max(name), false) AS conflict
FROM c GROUP BY id
"""

# Positional outcome classes for the sorted distinct outcomes.
OUTCOME_LOOKUP_SQL = """
SELECT event, simple_event, CAST(row_number() OVER (ORDER BY event) AS INT) AS position
FROM outcome_codes
"""

# Positional pitch classes for the sorted distinct codes.
PITCH_CLASS_LOOKUP_SQL = """
SELECT pitch_type, simple_pitch_type, fastball,
  CAST(row_number() OVER (ORDER BY pitch_type) AS INT) AS position
FROM pitch_codes
"""

# Scores with rank and field size: the whole scoring job's score table.
SEASON_SCORES_TABLE_SQL = f"""
SELECT s.pitcher, s.pitcher_name, s.mean_abs_diff, s.sq_diff, s.mean_abs_diff_2 AS mixingscore,
  s.ff_p_total, s.diffs, r.rank, r.outof
FROM ({PREDICTIVITY_SCORES_SQL}) s JOIN ({SCORE_RANKING_SQL}) r ON s.pitcher = r.pitcher
"""

# Heatmap corners with names: the chart job's returned table.
NAMED_HEATMAP_CORNERS_SQL = f"""
SELECT h.pitcher, d.name AS pitcher_name, h."count", h.point_ind, h.x, h.y, h.offspeed
FROM ({HEATMAP_CORNERS_SQL}) h LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON h.pitcher = d.id
"""

# The live ranking's final state: the ranking with names.
NAMED_SCORE_RANKING_SQL = f"""
SELECT r.pitcher, d.name AS pitcher_name, r.mixingscore, r.rank, r.outof
FROM ({SCORE_RANKING_SQL}) r LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON r.pitcher = d.id
"""

# The clean table's columns, one row per pitch id.
PITCH_LOG_DEDUP_SQL = f"""
SELECT pitch_id, gid, ab_num, pitch_seq, pitcher, batter, event, pitch_type, "type", b, s,
  b_hand, p_throws, start_speed, des, tfs, loaded_at
FROM ({DEDUPED_PITCHES_SQL})
"""

COUNT_STATES_OUTPUT_SQL = f"""
SELECT pitch_id, gid, ab_num, pitch_seq, pitcher, pitch_type, "type", balls, strikes, "count",
  next_balls, next_strikes, next_count, "last", final_count, hand_match
FROM {_STATES}
"""

# The five nearest other pitchers over the counts both were seen in.
SIMILAR_PITCHERS_SQL = f"""
WITH c AS ({_CELLS}),
d AS (
  SELECT a.pitcher, b.pitcher AS neighbour,
    sum(a.freq * abs(a.ff_p_diff - b.ff_p_diff)) / sum(a.freq) AS distance
  FROM c a JOIN c b ON a."count" = b."count" AND a.pitcher <> b.pitcher GROUP BY ALL
)
SELECT d.pitcher,
  CAST(row_number() OVER (PARTITION BY d.pitcher ORDER BY round(distance, 12), neighbour) AS INT)
    AS position,
  neighbour, n.name AS neighbour_name, distance
FROM d LEFT JOIN ({PLAYER_DIRECTORY_SQL}) n ON d.neighbour = n.id
QUALIFY position <= 5
"""

# The published score with the class of the pitcher's previous pitch in place of the count.
SEQUENCE_PREDICTIVITY_SQL = f"""
WITH e AS (
  SELECT pitcher, fastball, coalesce(lag(fastball) OVER
    (PARTITION BY gid, ab_num, pitcher ORDER BY pitch_seq, pitch_id), 'first') AS state
  FROM ({ELIGIBLE_SQL})
),
t AS (SELECT pitcher, state, count(*) AS n, count_if(fastball = 'F') / count(*) AS ff_p FROM e GROUP BY ALL),
l AS (SELECT state, sum(n) / sum(sum(n)) OVER () AS freq FROM t GROUP BY state),
j AS (
  SELECT t.*, l.freq, sum(ff_p * l.freq) OVER (PARTITION BY pitcher) AS adjusted
  FROM t JOIN l ON t.state = l.state
)
SELECT j.pitcher, max(d.name) AS pitcher_name, sum(abs(ff_p - adjusted) * freq) AS sequence_score,
  max(r.mixingscore) AS count_score,
  max(CASE WHEN state = 'F' THEN ff_p END) AS after_fastball,
  max(CASE WHEN state = 'O' THEN ff_p END) AS after_offspeed
FROM j LEFT JOIN ({SCORE_RANKING_SQL}) r ON j.pitcher = r.pitcher
LEFT JOIN ({PLAYER_DIRECTORY_SQL}) d ON j.pitcher = d.id
GROUP BY j.pitcher HAVING sum(n) > 1500
"""

# Rates of the five outcome classes against the published score.
PREDICTIVITY_VS_RESULTS_SQL = f"""
WITH a AS (SELECT last_pitcher AS pitcher, simple_event FROM ({AT_BAT_SUMMARY_SQL})
           WHERE simple_event IS NOT NULL),
o AS (SELECT * FROM (VALUES ('Out'), ('Hit'), ('BB'), ('K'), ('HBP')) v(simple_event)),
r AS (
  SELECT s.pitcher, s.mixingscore AS score, o.simple_event,
    count_if(a.simple_event = o.simple_event) / count(*) AS rate
  FROM ({SCORE_RANKING_SQL}) s JOIN a ON s.pitcher = a.pitcher CROSS JOIN o GROUP BY ALL
)
SELECT o.simple_event, count(r.pitcher) AS pitchers, avg(rate) AS mean_rate,
  CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT rate) > 1 THEN corr(rate, score) END AS pearson,
  CASE WHEN count(DISTINCT score) > 1 THEN regr_slope(rate, score) END AS slope
FROM o LEFT JOIN r ON o.simple_event = r.simple_event GROUP BY o.simple_event
"""

# How each at-bat ended, and between whom.
AT_BAT_ENDS_SQL = f"""
SELECT gid, ab_num, pitcher, batter, simple_event,
  row_number() OVER (PARTITION BY pitcher, batter ORDER BY gid, ab_num) AS meeting
FROM (
  SELECT d.*, o.simple_event,
    row_number() OVER (PARTITION BY gid, ab_num ORDER BY pitch_seq DESC, pitch_id DESC) AS from_end
  FROM ({DEDUPED_PITCHES_SQL}) d LEFT JOIN outcome_codes o ON d.event = o.event
) WHERE from_end = 1
"""

# What each pitcher threw in each game, how their at-bats ended, and how rested they were.
PITCHER_GAME_LOG_SQL = f"""
WITH t AS (
  SELECT gid, pitcher, try_strptime(substr(gid, 5, 10), '%Y_%m_%d')::DATE AS game_date,
    count(*) AS pitches,
    avg(CASE WHEN c.fastball = 'F' AND start_speed > 0 THEN start_speed END) AS fastball_speed
  FROM ({DEDUPED_PITCHES_SQL}) d LEFT JOIN pitch_codes c ON d.pitch_type = c.pitch_type GROUP BY ALL
),
e AS (
  SELECT gid, pitcher, count(*) AS batters, count_if(simple_event = 'Hit') AS hits,
    count_if(simple_event = 'BB') AS walks, count_if(simple_event = 'K') AS strikeouts
  FROM ({AT_BAT_ENDS_SQL}) GROUP BY gid, pitcher
)
SELECT t.gid, t.pitcher, n.name AS pitcher_name, t.game_date, t.pitches,
  coalesce(batters, 0) AS batters, coalesce(hits, 0) AS hits, coalesce(walks, 0) AS walks,
  coalesce(strikeouts, 0) AS strikeouts, fastball_speed,
  t.game_date - (SELECT max(b.game_date) FROM t b
                 WHERE b.pitcher = t.pitcher AND b.game_date < t.game_date) AS days_rest,
  (SELECT CAST(sum(b.pitches) AS BIGINT) FROM t b WHERE b.pitcher = t.pitcher
     AND b.game_date BETWEEN t.game_date - 6 AND t.game_date) AS pitches_7_days
FROM t LEFT JOIN e ON t.gid = e.gid AND t.pitcher = e.pitcher
LEFT JOIN ({PLAYER_DIRECTORY_SQL}) n ON t.pitcher = n.id
"""

# Outcomes and fastball use by how often pitcher and batter have met.
FAMILIARITY_EFFECT_SQL = f"""
WITH a AS (SELECT *, CASE WHEN simple_event IN ('Hit', 'BB', 'HBP') THEN 1
                          WHEN simple_event IS NOT NULL THEN 0 END AS reached FROM ({AT_BAT_ENDS_SQL})),
r AS (
  SELECT meeting, count(*) AS at_bats, avg(reached) AS on_base,
    avg(CASE WHEN reached IS NOT NULL THEN usual END) AS expected_on_base
  FROM (SELECT *, avg(reached) OVER (PARTITION BY pitcher) AS usual FROM a) GROUP BY meeting
),
e AS (
  SELECT gid, ab_num, pitcher, CAST(fastball = 'F' AS INT) AS fast,
    avg(CAST(fastball = 'F' AS INT)) OVER (PARTITION BY pitcher, "count") AS usual
  FROM ({ELIGIBLE_SQL})
),
p AS (
  SELECT meeting, count(*) AS pitches, avg(fast) AS fastball_share, avg(usual) AS expected_fastball_share
  FROM e JOIN a USING (gid, ab_num, pitcher) GROUP BY meeting
)
SELECT r.*, coalesce(pitches, 0) AS pitches, fastball_share, expected_fastball_share
FROM r LEFT JOIN p ON r.meeting = p.meeting
"""


def _likelihood(n: str, fast: str) -> str:
    """Log-likelihood of ``fast`` fastballs among ``n`` pitches under their own share."""
    parts = [fast, f"({n} - {fast})"]
    return "(" + " + ".join(f"CASE WHEN {p} > 0 THEN {p} * ln({p} / {n}) ELSE 0 END" for p in parts) + ")"


# The date that best splits each qualified pitcher's season by fastball share.
FASTBALL_CHANGE_DATES_SQL = f"""
WITH e AS (SELECT pitcher, try_strptime(substr(gid, 5, 10), '%Y_%m_%d')::DATE AS day,
             CAST(fastball = 'F' AS INT) AS fast FROM ({ELIGIBLE_SQL})),
q AS (SELECT pitcher FROM e GROUP BY pitcher HAVING count(*) > 1500),
d AS (SELECT pitcher, day, count(*) AS n, sum(fast) AS f FROM e WHERE day IS NOT NULL GROUP BY ALL),
s AS (
  SELECT a.pitcher, a.day, sum(b.n) AS n, sum(b.f) AS f,
    sum(CASE WHEN b.day < a.day THEN b.n END) AS n0, sum(CASE WHEN b.day < a.day THEN b.f END) AS f0
  FROM d a JOIN d b ON a.pitcher = b.pitcher GROUP BY ALL
),
g AS (
  SELECT pitcher, day, f0 / n0 AS share_before, (f - f0) / (n - n0) AS share_after,
    {_likelihood("n0", "f0")} + {_likelihood("(n - n0)", "(f - f0)")} - {_likelihood("n", "f")} AS gain
  FROM s WHERE n0 > 0
),
best AS (
  SELECT * FROM (SELECT *, max(gain) OVER (PARTITION BY pitcher) AS top FROM g) WHERE gain >= top - 1e-6
  QUALIFY row_number() OVER (PARTITION BY pitcher ORDER BY day) = 1
)
SELECT q.pitcher, n.name AS pitcher_name, day AS change_date, gain, share_before, share_after
FROM q LEFT JOIN best ON q.pitcher = best.pitcher LEFT JOIN ({PLAYER_DIRECTORY_SQL}) n ON q.pitcher = n.id
"""

#: Report name -> reference SQL.
REFERENCE_SQL = {
    "pitch_log_dedup": PITCH_LOG_DEDUP_SQL,
    "player_directory": PLAYER_DIRECTORY_SQL,
    "outcome_lookup": OUTCOME_LOOKUP_SQL,
    "pitch_class_lookup": PITCH_CLASS_LOOKUP_SQL,
    "enriched_pitches": ENRICHED_PITCHES_SQL,
    "count_states": COUNT_STATES_OUTPUT_SQL,
    "eligible_pitches": ELIGIBLE_PITCHES_SQL,
    "count_rates": COUNT_RATES_SQL,
    "pitcher_repertoire": PITCHER_REPERTOIRE_SQL,
    "league_count_frequency": LEAGUE_COUNT_FREQUENCY_SQL,
    "frequent_pitch_types": FREQUENT_PITCH_TYPES_SQL,
    "pitch_mix_by_count": PITCH_MIX_BY_COUNT_SQL,
    "league_rate_by_count": LEAGUE_RATE_BY_COUNT_SQL,
    "count_deviations": COUNT_DEVIATIONS_SQL,
    "predictivity_scores": PREDICTIVITY_SCORES_SQL,
    "score_ranking": SCORE_RANKING_SQL,
    "leaderboard_top": LEADERBOARD_TOP_SQL,
    "leaderboard_bottom": LEADERBOARD_BOTTOM_SQL,
    "count_vs_overall": COUNT_VS_OVERALL_SQL,
    "offspeed_grid": OFFSPEED_GRID_SQL,
    "offspeed_profile_wide": OFFSPEED_PROFILE_WIDE_SQL,
    "pitcher_roster": PITCHER_ROSTER_SQL,
    "pitcher_lookup": PITCHER_LOOKUP_SQL,
    "heatmap_corners": HEATMAP_CORNERS_SQL,
    "heatmap_labels": HEATMAP_LABELS_SQL,
    "heatmap_tiles": HEATMAP_TILES_SQL,
    "pitcher_headlines": PITCHER_HEADLINES_SQL,
    "pitcher_json_export": DOCUMENT_CELLS_SQL,
    "document_export_job": DOCUMENT_CELLS_SQL,
    "export_key_listing": EXPORT_KEY_LISTING_SQL,
    "at_bat_summary": AT_BAT_SUMMARY_SQL,
    "pitcher_change_at_bats": PITCHER_CHANGE_AT_BATS_SQL,
    "count_transitions": COUNT_TRANSITIONS_SQL,
    "outcome_by_count": OUTCOME_BY_COUNT_SQL,
    "pitch_log_quality": PITCH_LOG_QUALITY_SQL,
    "own_count_mix": OWN_COUNT_MIX_SQL,
    "score_by_repertoire": SCORE_BY_REPERTOIRE_SQL,
    "score_agreement": SCORE_AGREEMENT_SQL,
    "export_gaps": EXPORT_GAPS_SQL,
    "platoon_scores": PLATOON_SCORES_SQL,
    "split_half_scores": SPLIT_HALF_SCORES_SQL,
    "threshold_sensitivity": THRESHOLD_SENSITIVITY_SQL,
    "season_to_date_scores": SEASON_TO_DATE_SCORES_SQL,
    "similar_pitchers": SIMILAR_PITCHERS_SQL,
    "sequence_predictivity": SEQUENCE_PREDICTIVITY_SQL,
    "predictivity_vs_results": PREDICTIVITY_VS_RESULTS_SQL,
    "pitcher_game_log": PITCHER_GAME_LOG_SQL,
    "familiarity_effect": FAMILIARITY_EFFECT_SQL,
    "fastball_change_dates": FASTBALL_CHANGE_DATES_SQL,
    "player_directory_load": PLAYER_DIRECTORY_LOAD_SQL,
    "season_score_job": SEASON_SCORES_TABLE_SQL,
    "chart_data_job": NAMED_HEATMAP_CORNERS_SQL,
    "pitch_upsert_merge": PITCH_LOG_DEDUP_SQL,
}
