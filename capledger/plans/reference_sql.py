"""Reference SQL of the published results, for DuckDB over the input tables.

Each ``*_SQL`` constant states one result of :mod:`capledger.plans.queries`
as a plain SQL query over views named like the input tables. The tests run
both and compare. The SQL is written for clarity, not speed; it is a second,
independent statement of the same rules, not how the jobs compute them.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _nan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


# Cap branch ------------------------------------------------------------------

CONTRACT_YEARS_CTE = f"""
cy_raw AS (
  SELECT contract_id, player, otc_id, position, unnest(cols) AS e,
         generate_subscripts(cols, 1) - 1 AS idx
  FROM contracts WHERE cols IS NOT NULL),
contract_years AS (
  SELECT contract_id, CAST(idx AS INTEGER) AS idx, player, otc_id, position,
         e.year AS year, e.team AS team, {_nan('e.cap_percent')} AS cap_percent
  FROM cy_raw WHERE e.team IS DISTINCT FROM 'Total')"""

CLEAN_CTE = """
typed AS (
  SELECT player, otc_id,
         CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
         CASE team WHEN 'Redskins' THEN 'Commanders' WHEN 'Washington' THEN 'Commanders'
                   WHEN 'Lancers' THEN 'Sentinels' WHEN 'Capital City' THEN 'Sentinels'
                   ELSE team END AS team,
         position AS raw_position, cap_percent
  FROM contract_years),
clean AS (
  SELECT DISTINCT t.player, t.otc_id, t.year, t.team, m.position_mapping AS position, t.cap_percent
  FROM typed t LEFT JOIN contract_positions m
    ON t.raw_position IS NOT DISTINCT FROM m.contracts_data_position
  WHERE t.year BETWEEN 2013 AND 2024)"""

SPLIT_CTE = """
split_counts AS (
  SELECT year, otc_id, count(cap_percent) AS num_positions
  FROM clean WHERE otc_id IS NOT NULL GROUP BY year, otc_id),
split AS (
  SELECT c.player, c.otc_id, c.year, c.team, c.position, c.cap_percent, n.num_positions,
         CASE WHEN n.num_positions > 0 THEN c.cap_percent / n.num_positions END AS cap_percent_std
  FROM clean c LEFT JOIN split_counts n ON c.year = n.year AND c.otc_id = n.otc_id)"""

RESIDUAL_CTE = """
residual AS (
  SELECT year, team, 1.0 - coalesce(sum(cap_percent_std), 0.0) AS residual
  FROM split WHERE team IS NOT NULL GROUP BY year, team)"""

ALLOCATION_CTE = """
alloc_rows AS (
  SELECT player, otc_id, year, team, position, num_positions, cap_percent_std AS cap_pct_team FROM split
  UNION ALL
  SELECT 'vet_deadcap_other_alloc', CAST(NULL AS BIGINT), year, team, 'VDU', CAST(1 AS BIGINT), residual
  FROM residual),
allocation AS (SELECT *, cap_pct_team / 32.0 AS cap_pct_lg FROM alloc_rows)"""

CAP_CTES = (CONTRACT_YEARS_CTE, CLEAN_CTE, SPLIT_CTE, RESIDUAL_CTE, ALLOCATION_CTE)

CONTRACTS_WITH_HISTORY_SQL = """
SELECT contract_id, player, gsis_id, otc_id, position, CAST(len(cols) AS INTEGER) AS n_cols
FROM contracts WHERE cols IS NOT NULL"""

CONTRACT_YEARS_SQL = _with(CONTRACT_YEARS_CTE) + "SELECT * FROM contract_years"

CLEAN_CONTRACT_YEARS_SQL = _with(CONTRACT_YEARS_CTE, CLEAN_CTE) + "SELECT * FROM clean"

SPLIT_CAP_SHARE_SQL = _with(CONTRACT_YEARS_CTE, CLEAN_CTE, SPLIT_CTE) + "SELECT * FROM split"

RESIDUAL_CAP_SQL = _with(CONTRACT_YEARS_CTE, CLEAN_CTE, SPLIT_CTE, RESIDUAL_CTE) + \
    "SELECT * FROM residual"

CAP_ALLOCATION_SQL = _with(*CAP_CTES) + """
SELECT player, otc_id, year, team, position, num_positions, cap_pct_team, cap_pct_lg
FROM allocation"""

CONTRACTS_MISSING_HISTORY_SQL = f"""
SELECT contract_id, player, position, team, is_active, year_signed, years, value, apy,
       {_nan('guaranteed')} AS guaranteed, apy_cap_pct, gsis_id, otc_id, cols, loaded_at
FROM contracts
WHERE cols IS NULL AND year_signed >= 2013 AND year_signed <> 2025
ORDER BY guaranteed ASC NULLS LAST, contract_id ASC"""

SPLIT_PLAYER_YEARS_SQL = _with(CONTRACT_YEARS_CTE, CLEAN_CTE) + """
SELECT otc_id, year, count(*) AS rows, count(DISTINCT team) AS teams,
       count(DISTINCT position) AS positions, count(cap_percent) AS num_positions
FROM clean WHERE otc_id IS NOT NULL
GROUP BY otc_id, year HAVING count(*) > 1"""

# Draft branch ----------------------------------------------------------------

_CELL = ("regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace("
         "regexp_replace(x, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&#160;', ' '), '&lt;', '<'), "
         "'&gt;', '>'), '&quot;', '\"'), '&#34;', '\"'), '&#39;', ''''), '&apos;', ''''), "
         "'&amp;', '&'), '^[\\s\\x{00a0}]+|[\\s\\x{00a0}]+$', '', 'g')")

_NUM = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

TABLE_CELLS_CTE = f"""
page_tables AS (
  SELECT page_id, regexp_extract_all(
           regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)(?:</table\\s*>|$)', 1),
           '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1) AS trs
  FROM chart_pages WHERE regexp_matches(html, '(?i)<table\\b')),
page_rows AS (
  SELECT page_id, unnest(trs) AS tr, generate_subscripts(trs, 1) - 1 AS row_idx FROM page_tables),
row_cells AS (
  SELECT page_id, row_idx,
         list_transform(regexp_extract_all(tr, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1),
                        lambda x: {_CELL}) AS cells
  FROM page_rows)"""

CHARTS_ALL_CTE = f"""
chart_pairs AS (
  SELECT page_id, replace(cells[2 * j + 1], ',', '') AS p, replace(cells[2 * j + 2], ',', '') AS v
  FROM row_cells, range(8) AS t(j) WHERE row_idx >= 1),
charts_all AS (
  SELECT page_id, CAST(TRY_CAST(p AS DOUBLE) AS INTEGER) AS pick, TRY_CAST(v AS DOUBLE) AS fs_val
  FROM chart_pairs
  WHERE coalesce(regexp_full_match(p, {_NUM}) AND regexp_full_match(v, {_NUM})
                 AND TRY_CAST(p AS DOUBLE) = floor(TRY_CAST(p AS DOUBLE)), false)),
chart AS (SELECT pick, fs_val FROM charts_all WHERE page_id = 1)"""

VALUED_CTE = """
valued_flagged AS (
  SELECT d.season AS year, d.round, d.pick, d.team, d.gsis_id, d.pfr_player_name,
         coalesce(c.fs_val, 190.0) AS fs_val, t.DraftTeamAbv, t.TeamID, t.CapTeam,
         m.position_mapping AS position, c.pick IS NOT NULL AS on_chart
  FROM draft_picks d
  LEFT JOIN chart c ON d.pick = c.pick
  LEFT JOIN draft_teams t ON d.team = t.DraftTeamAbv
  LEFT JOIN draft_positions m ON d.position = m.draft_data_position
  WHERE d.season BETWEEN 2013 AND 2024),
valued AS (
  SELECT year, round, pick, team, gsis_id, pfr_player_name, fs_val, DraftTeamAbv, TeamID,
         CapTeam, position FROM valued_flagged)"""

SHARES_CTE = """
league_value AS (SELECT year, sum(fs_val) AS total FROM valued GROUP BY year),
team_value AS (SELECT year, TeamID, sum(fs_val) AS total FROM valued
               WHERE TeamID IS NOT NULL GROUP BY year, TeamID),
shares AS (
  SELECT v.*, v.fs_val / l.total AS draft_pct_lg, v.fs_val / t.total AS draft_pct_team
  FROM valued v LEFT JOIN league_value l ON v.year = l.year
  LEFT JOIN team_value t ON v.year = t.year AND v.TeamID = t.TeamID)"""

DRAFT_CTES = (TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE, SHARES_CTE)

HTML_TABLE_EXTRACT_SQL = _with(TABLE_CELLS_CTE) + """,
cell_rows AS (SELECT page_id, row_idx, unnest(cells) AS cell,
                     generate_subscripts(cells, 1) - 1 AS col_idx FROM row_cells)
SELECT page_id, CAST(row_idx AS INTEGER) AS row_idx, CAST(col_idx AS INTEGER) AS col_idx, cell
FROM cell_rows"""

PICK_VALUE_CHART_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE) + "SELECT pick, fs_val FROM chart"

PICK_VALUE_CHARTS_ALL_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE) + \
    "SELECT page_id, pick, fs_val FROM charts_all"

CHART_PAGE_CHECK_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE) + """,
per_page AS (
  SELECT page_id, count(*) AS n, count(DISTINCT pick) AS d, min(pick) AS lo, max(pick) AS hi
  FROM charts_all GROUP BY page_id)
SELECT p.page_id, coalesce(regexp_matches(p.html, '(?i)<table\\b'), false) AS has_table,
       coalesce(c.n, 0) AS chart_rows,
       coalesce(c.n = 256 AND c.d = 256 AND c.lo = 1 AND c.hi = 256, false) AS complete
FROM chart_pages p LEFT JOIN per_page c ON p.page_id = c.page_id"""

CHART_REVISION_SPREAD_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE) + """
SELECT pick, count(DISTINCT page_id) AS pages, min(fs_val) AS min_val, max(fs_val) AS max_val,
       avg(fs_val) AS avg_val
FROM charts_all GROUP BY pick"""

VALUED_DRAFT_PICKS_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + "SELECT * FROM valued"

DRAFT_CAPITAL_SHARES_SQL = _with(*DRAFT_CTES) + "SELECT * FROM shares"

DRAFT_VALUE_BY_YEAR_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + """
SELECT year, sum(fs_val) AS total_value, count(*) AS picks FROM valued GROUP BY year"""

DRAFT_VALUE_BY_TEAM_YEAR_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + """
SELECT year, TeamID, sum(fs_val) AS total_value, count(*) AS picks
FROM valued WHERE TeamID IS NOT NULL GROUP BY year, TeamID"""

DEFAULT_VALUED_PICKS_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + """
SELECT year, CASE WHEN pick IS NULL THEN 'null_pick' ELSE 'off_chart' END AS reason,
       count(*) AS picks
FROM valued_flagged WHERE NOT on_chart GROUP BY 1, 2"""

DRAFT_VALUE_BY_POSITION_YEAR_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + """
SELECT year, position, sum(fs_val) AS total_value, count(*) AS picks
FROM valued WHERE position IS NOT NULL GROUP BY year, position"""

# Games -----------------------------------------------------------------------


def _outcomes_cte(source: str = "schedules", types: str = "('REG')",
                  extra: str = "") -> str:
    return f"""
outcomes AS (
  SELECT game_id, season, week,
         CASE WHEN result > 0 THEN home_team WHEN result < 0 THEN away_team ELSE 'TIE' END AS winning_team,
         CASE WHEN result > 0 THEN away_team WHEN result < 0 THEN home_team ELSE 'TIE' END AS losing_team,
         CASE WHEN coalesce(result = 0, true) THEN home_team END AS tie_team_1,
         CASE WHEN coalesce(result = 0, true) THEN away_team END AS tie_team_2
  FROM {source}
  WHERE season BETWEEN 2013 AND 2024 AND game_type IN {types} {extra})"""


RESULT_COUNTS_CTE = """
result_counts AS (
  SELECT outcome, team, season, count(*) AS games FROM (
    SELECT 'wins' AS outcome, winning_team AS team, season FROM outcomes
    UNION ALL SELECT 'losses', losing_team, season FROM outcomes
    UNION ALL SELECT 'tie_1', tie_team_1, season FROM outcomes
    UNION ALL SELECT 'tie_2', tie_team_2, season FROM outcomes)
  WHERE team IS NOT NULL AND team <> 'TIE'
  GROUP BY outcome, team, season),
records AS (
  SELECT team, season,
         coalesce(sum(games) FILTER (WHERE outcome = 'wins'), 0) AS wins,
         coalesce(sum(games) FILTER (WHERE outcome = 'losses'), 0) AS losses,
         coalesce(sum(games) FILTER (WHERE outcome IN ('tie_1', 'tie_2')), 0) AS ties
  FROM result_counts GROUP BY team, season)"""

WIN_TABLE_SELECT = """
SELECT r.season AS year,
       (CAST(r.wins AS DOUBLE) + 0.5 * CAST(r.ties AS DOUBLE)) / CAST(r.wins + r.losses + r.ties AS DOUBLE) AS win_pct,
       w.Team
FROM records r LEFT JOIN wins_teams w ON r.team = w.WinsTeamAbv
WHERE r.wins + r.losses >= 1"""

LATEST_GAMES_CTE = """
latest_games AS (
  SELECT * FROM schedules
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1)"""

GAME_OUTCOMES_SQL = _with(_outcomes_cte()) + "SELECT * FROM outcomes"

TEAM_RESULT_COUNTS_SQL = _with(_outcomes_cte(), RESULT_COUNTS_CTE) + "SELECT * FROM result_counts"

WIN_PCT_SEASON_SQL = _with(_outcomes_cte(), RESULT_COUNTS_CTE) + WIN_TABLE_SELECT

WIN_PCT_PLAYED_ONLY_SQL = _with(_outcomes_cte(extra="AND result IS NOT NULL"),
                                RESULT_COUNTS_CTE) + WIN_TABLE_SELECT

WIN_PCT_POSTSEASON_SQL = _with(_outcomes_cte(types="('WC', 'DIV', 'CON', 'SB')"),
                               RESULT_COUNTS_CTE) + WIN_TABLE_SELECT

WIN_PCT_SEASON_LATEST_SQL = _with(LATEST_GAMES_CTE, _outcomes_cte(source="latest_games"),
                                  RESULT_COUNTS_CTE) + WIN_TABLE_SELECT

TEAM_SEASON_RECORDS_SQL = _with(_outcomes_cte(), RESULT_COUNTS_CTE) + """
SELECT r.team, r.season, w.Team, CAST(r.wins AS BIGINT) AS wins, CAST(r.losses AS BIGINT) AS losses,
       CAST(r.ties AS BIGINT) AS ties, CAST(r.wins + r.losses + r.ties AS BIGINT) AS games
FROM records r LEFT JOIN wins_teams w ON r.team = w.WinsTeamAbv"""

SCHEDULES_LATEST_SQL = _with(LATEST_GAMES_CTE) + "SELECT * FROM latest_games"

# Marts -----------------------------------------------------------------------

LEAGUE_SIDES_CTE = """
draft_side AS (SELECT year, position, sum(draft_pct_lg) AS draft_pct_lg
               FROM shares WHERE position IS NOT NULL GROUP BY year, position),
cap_side AS (SELECT year, position, coalesce(sum(cap_pct_team), 0.0) AS cap_pct_team,
                    coalesce(sum(cap_pct_lg), 0.0) AS cap_pct_lg
             FROM allocation WHERE position IS NOT NULL GROUP BY year, position)"""

CAPITAL_BY_POSITION_YEAR_SQL = _with(*CAP_CTES, *DRAFT_CTES, LEAGUE_SIDES_CTE) + """
SELECT d.year, d.position, d.draft_pct_lg, c.cap_pct_team, c.cap_pct_lg
FROM draft_side d LEFT JOIN cap_side c ON d.year = c.year AND d.position = c.position"""

CAPITAL_BY_POSITION_YEAR_FULL_SQL = _with(*CAP_CTES, *DRAFT_CTES, LEAGUE_SIDES_CTE) + """
SELECT coalesce(d.year, c.year) AS year, coalesce(d.position, c.position) AS position,
       d.draft_pct_lg, c.cap_pct_team, c.cap_pct_lg
FROM draft_side d FULL OUTER JOIN cap_side c ON d.year = c.year AND d.position = c.position"""

TEAM_MART_CTE = """
team_draft AS (
  SELECT year, position, TeamID, sum(draft_pct_lg) AS draft_pct_lg, sum(draft_pct_team) AS draft_pct_team
  FROM shares WHERE position IS NOT NULL AND TeamID IS NOT NULL GROUP BY year, position, TeamID),
team_cap AS (
  SELECT year, team, position, coalesce(sum(cap_pct_team), 0.0) AS cap_pct_team,
         coalesce(sum(cap_pct_lg), 0.0) AS cap_pct_lg
  FROM allocation WHERE team IS NOT NULL AND position IS NOT NULL GROUP BY year, team, position),
bridge AS (SELECT DISTINCT CapTeam, TeamID FROM draft_teams),
team_cap_ids AS (SELECT c.*, b.TeamID FROM team_cap c LEFT JOIN bridge b ON c.team = b.CapTeam),
team_mart_id AS (
  SELECT coalesce(d.year, c.year) AS year, coalesce(d.position, c.position) AS position,
         coalesce(d.draft_pct_lg, 0.0) AS draft_pct_lg, coalesce(d.draft_pct_team, 0.0) AS draft_pct_team,
         c.team, coalesce(d.TeamID, c.TeamID) AS TeamID, c.cap_pct_team, c.cap_pct_lg
  FROM team_draft d FULL OUTER JOIN team_cap_ids c
    ON d.year = c.year AND d.position = c.position AND d.TeamID = c.TeamID),
team_mart AS (
  SELECT year, position, draft_pct_lg, draft_pct_team, team, cap_pct_team, cap_pct_lg
  FROM team_mart_id)"""

MART_CTES = (*CAP_CTES, *DRAFT_CTES, TEAM_MART_CTE)

CAPITAL_BY_POSITION_TEAM_YEAR_SQL = _with(*MART_CTES) + "SELECT * FROM team_mart"

CAPITAL_BY_POSITION_TEAM_YEAR_WITH_ID_SQL = _with(*MART_CTES) + "SELECT * FROM team_mart_id"

CAP_FOCUS_ALL_YEARS_SQL = _with(*MART_CTES) + """,
totals AS (SELECT year, team, coalesce(sum(cap_pct_team), 0.0) AS cap_total
           FROM team_mart WHERE team IS NOT NULL GROUP BY year, team)
SELECT m.*, t.cap_total, t.cap_total - m.cap_pct_team AS cap_other
FROM team_mart m LEFT JOIN totals t ON m.year = t.year AND m.team = t.team"""

CAP_FOCUS_BREAKDOWN_SQL = _with(*MART_CTES) + """,
totals AS (SELECT team, coalesce(sum(cap_pct_team), 0.0) AS cap_total
           FROM team_mart WHERE team IS NOT NULL AND year = 2017 GROUP BY team)
SELECT m.*, t.cap_total, t.cap_total - m.cap_pct_team AS cap_other
FROM team_mart m LEFT JOIN totals t ON m.team = t.team
WHERE m.year = 2017 AND m.position = 'VDU'
ORDER BY m.team ASC NULLS LAST"""

WIDE_CTE = """
wide AS (
  SELECT year, team,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'QB'), 0.0) AS cap_qb,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'RB'), 0.0) AS cap_rb,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'WR'), 0.0) AS cap_wr,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'TE'), 0.0) AS cap_te,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'OL'), 0.0) AS cap_ol,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'DL'), 0.0) AS cap_dl,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'LB'), 0.0) AS cap_lb,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'DB'), 0.0) AS cap_db,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'K'), 0.0) AS cap_k,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'P'), 0.0) AS cap_p,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'LS'), 0.0) AS cap_ls,
    coalesce(sum(cap_pct_team) FILTER (WHERE position = 'VDU'), 0.0) AS cap_vdu,
    coalesce(sum(cap_pct_team) FILTER (WHERE position IS NULL), 0.0) AS cap_unmapped
  FROM allocation WHERE team IS NOT NULL GROUP BY year, team)"""

TEAM_CAP_SHARE_WIDE_SQL = _with(*CAP_CTES, WIDE_CTE) + "SELECT * FROM wide"

ALLOCATION_VS_WINS_SQL = _with(*CAP_CTES, WIDE_CTE, _outcomes_cte(), RESULT_COUNTS_CTE) + """,
win_table AS (""" + WIN_TABLE_SELECT + """)
SELECT w.year, w.team, v.win_pct, w.cap_qb, w.cap_rb, w.cap_wr, w.cap_te, w.cap_ol, w.cap_dl,
       w.cap_lb, w.cap_db, w.cap_k, w.cap_p, w.cap_ls, w.cap_vdu, w.cap_unmapped
FROM wide w JOIN win_table v ON w.year = v.year AND w.team = v.Team"""

# Checks ----------------------------------------------------------------------

LOOKUP_SHEET_CHECK_SQL = """
SELECT 'contract_positions' AS sheet, count(*) AS rows,
       (SELECT count(*) FROM (SELECT contracts_data_position FROM contract_positions
                              GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE position_mapping IS NULL) AS null_targets
FROM contract_positions
UNION ALL
SELECT 'draft_positions', count(*),
       (SELECT count(*) FROM (SELECT draft_data_position FROM draft_positions
                              GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE position_mapping IS NULL)
FROM draft_positions
UNION ALL
SELECT 'draft_teams', count(*),
       (SELECT count(*) FROM (SELECT DraftTeamAbv FROM draft_teams GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE TeamID IS NULL OR CapTeam IS NULL)
FROM draft_teams
UNION ALL
SELECT 'wins_teams', count(*),
       (SELECT count(*) FROM (SELECT WinsTeamAbv FROM wins_teams GROUP BY 1 HAVING count(*) > 1)),
       count(*) FILTER (WHERE Team IS NULL)
FROM wins_teams"""

UNMAPPED_CODES_REPORT_SQL = _with(CONTRACT_YEARS_CTE, CLEAN_CTE) + """
SELECT 'contract_position' AS source, position AS code, count(*) AS rows FROM contracts
WHERE position IS NULL OR position NOT IN (SELECT contracts_data_position FROM contract_positions
                                            WHERE position_mapping IS NOT NULL)
GROUP BY position
UNION ALL
SELECT 'draft_position', position, count(*) FROM draft_picks
WHERE position IS NULL OR position NOT IN (SELECT draft_data_position FROM draft_positions)
GROUP BY position
UNION ALL
SELECT 'draft_team', team, count(*) FROM draft_picks
WHERE team IS NULL OR team NOT IN (SELECT DraftTeamAbv FROM draft_teams)
GROUP BY team
UNION ALL
SELECT 'wins_team', code, count(*) FROM (
  SELECT home_team AS code FROM schedules UNION ALL SELECT away_team FROM schedules)
WHERE code IS NULL OR code NOT IN (SELECT WinsTeamAbv FROM wins_teams)
GROUP BY code
UNION ALL
SELECT 'cap_team', team, count(*) FROM clean
WHERE team IS NULL OR team NOT IN (SELECT CapTeam FROM draft_teams)
GROUP BY team"""

PLACEHOLDER_ID_SHARE_SQL = _with(*CAP_CTES) + """,
players AS (SELECT * FROM allocation
            WHERE otc_id IS NOT NULL OR player <> 'vet_deadcap_other_alloc')
SELECT year, count(*) FILTER (WHERE otc_id = 0) AS rows,
       CAST(count(*) FILTER (WHERE otc_id = 0) AS DOUBLE) / count(*) AS row_share,
       coalesce(sum(cap_pct_team) FILTER (WHERE otc_id = 0), 0.0) AS cap_share,
       CASE WHEN coalesce(sum(cap_pct_team), 0.0) = 0 THEN NULL
            ELSE coalesce(sum(cap_pct_team) FILTER (WHERE otc_id = 0), 0.0) / sum(cap_pct_team) END
         AS cap_share_of_players
FROM players GROUP BY year"""

# Identity, defects and franchise numbers ------------------------------------------

PLACEHOLDER_PLAYER_MATCHES_SQL = """
WITH named AS (SELECT contract_id, otc_id, lower(trim(player, ' ')) AS name, position FROM contracts),
known AS (SELECT DISTINCT name, otc_id FROM named WHERE otc_id <> 0),
known_groups AS (
  SELECT DISTINCT n.otc_id, m.position_mapping AS grp FROM named n
  JOIN contract_positions m ON n.position = m.contracts_data_position
  WHERE n.otc_id <> 0 AND m.position_mapping IS NOT NULL),
unmatched AS (SELECT * FROM named WHERE otc_id IS NULL OR otc_id = 0),
pairs AS (
  SELECT u.contract_id, k.otc_id,
         EXISTS (SELECT 1 FROM contract_positions m JOIN known_groups g ON m.position_mapping = g.grp
                 WHERE m.contracts_data_position = u.position AND g.otc_id = k.otc_id) AS fits
  FROM unmatched u JOIN known k ON u.name = k.name),
counted AS (SELECT contract_id, count(*) AS n, count(*) FILTER (WHERE fits) AS f, min(otc_id) AS any_id,
                   min(otc_id) FILTER (WHERE fits) AS fit_id FROM pairs GROUP BY contract_id)
SELECT u.contract_id, coalesce(c.n, 0) AS candidates,
       CASE WHEN c.n IS NULL THEN 'none' WHEN c.n = 1 THEN 'name' WHEN c.f = 1 THEN 'name_position' ELSE 'ambiguous' END AS basis,
       CASE WHEN c.n = 1 THEN c.any_id WHEN c.f = 1 THEN c.fit_id END AS matched_otc_id
FROM unmatched u LEFT JOIN counted c ON u.contract_id = c.contract_id"""

CONTRACT_LATEST_SQL = f"""
SELECT c.contract_id, c.player, c.position, c.team, c.is_active, c.year_signed, c.years, c.value, c.apy,
       {_nan('c.guaranteed')} AS guaranteed, c.apy_cap_pct, c.gsis_id, c.otc_id, c.cols, c.loaded_at, d.deal_id
FROM contracts c LEFT JOIN contract_deals d ON c.contract_id = d.contract_id
QUALIFY d.deal_id IS NULL
  OR row_number() OVER (PARTITION BY d.deal_id ORDER BY c.loaded_at DESC, c.contract_id DESC) = 1"""

FEED_DEFECTS_AUDIT_SQL = _with(CONTRACT_YEARS_CTE) + """,
numbered AS (SELECT *, coalesce(regexp_full_match(year, '[+-]?[0-9]+'), false) AS is_number FROM contract_years),
games AS (SELECT *, max(loaded_at) OVER (PARTITION BY game_id) AS latest FROM schedules),
found AS (
  SELECT 'year_not_number' AS defect, CAST(NULL AS INTEGER) AS season FROM numbered WHERE NOT is_number
  UNION ALL SELECT 'cap_missing', TRY_CAST(year AS INTEGER) FROM numbered WHERE is_number AND cap_percent IS NULL
  UNION ALL SELECT 'result_missing', season FROM games
            WHERE game_type = 'REG' AND result IS NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL SELECT 'result_wrong', season FROM games WHERE game_type = 'REG' AND result <> home_score - away_score
  UNION ALL SELECT 'game_superseded', season FROM games WHERE game_type = 'REG' AND loaded_at < latest
  UNION ALL SELECT 'pick_repeated', season FROM (
    SELECT season, row_number() OVER (PARTITION BY season, round, pick, team, gsis_id, pfr_player_name, position,
                                      category, side, loaded_at) AS copy FROM draft_picks) WHERE copy > 1)
SELECT defect, season, count(*) AS rows FROM found
WHERE defect = 'year_not_number' OR season BETWEEN 2013 AND 2024 GROUP BY defect, season"""

DRAFT_CAPITAL_BY_PERIOD_CHART_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE, VALUED_CTE) + """,
whole AS (SELECT page_id FROM charts_all GROUP BY page_id
          HAVING count(*) = 256 AND count(DISTINCT pick) = 256 AND min(pick) = 1 AND max(pick) = 256),
drafts AS (SELECT season, min(loaded_at) AS first FROM draft_picks GROUP BY season),
in_force AS (
  SELECT d.season AS year, coalesce((SELECT p.page_id FROM chart_pages p WHERE p.page_id IN (SELECT page_id FROM whole)
                                       AND p.fetched_at < d.first ORDER BY p.fetched_at DESC, p.page_id LIMIT 1), 1) AS chart_page
  FROM drafts d),
twice AS (SELECT v.year, v.TeamID, f.chart_page, coalesce(c.fs_val, 190.0) AS then_val, v.fs_val
          FROM valued v JOIN in_force f ON v.year = f.year LEFT JOIN charts_all c ON c.page_id = f.chart_page AND c.pick = v.pick),
league AS (SELECT year, sum(then_val) AS t, sum(fs_val) AS r FROM twice GROUP BY year)
SELECT w.year, w.TeamID, w.chart_page, sum(w.then_val) / any_value(l.t) AS draft_pct_then, sum(w.fs_val) / any_value(l.r) AS draft_pct_ref
FROM twice w JOIN league l ON w.year = l.year WHERE w.TeamID IS NOT NULL GROUP BY w.year, w.TeamID, w.chart_page"""

FRANCHISE_CLEAN_CTE = """
franchise_typed AS (
  SELECT player, otc_id, CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
         CASE WHEN lower(team) IN ('redskins', 'washington') THEN 'commanders'
              WHEN lower(team) IN ('lancers', 'capital city') THEN 'sentinels' ELSE lower(team) END AS name,
         position AS raw_position, cap_percent
  FROM contract_years),
clean AS (
  SELECT DISTINCT t.player, t.otc_id, t.year, (SELECT min(d.TeamID) FROM draft_teams d WHERE lower(d.CapTeam) = t.name) AS team,
         m.position_mapping AS position, t.cap_percent
  FROM franchise_typed t LEFT JOIN contract_positions m ON t.raw_position IS NOT DISTINCT FROM m.contracts_data_position
  WHERE t.year BETWEEN 2013 AND 2024)"""

FRANCHISE_CAP_CTES = (CONTRACT_YEARS_CTE, FRANCHISE_CLEAN_CTE, SPLIT_CTE, RESIDUAL_CTE, ALLOCATION_CTE, """
franchise_cap AS (
  SELECT year, team AS TeamID, position, coalesce(sum(cap_pct_team), 0.0) AS cap_pct_team, coalesce(sum(cap_pct_lg), 0.0) AS cap_pct_lg
  FROM allocation WHERE team IS NOT NULL AND position IS NOT NULL GROUP BY ALL)""")

CAP_SHARE_BY_FRANCHISE_ID_SQL = _with(*FRANCHISE_CAP_CTES, *DRAFT_CTES) + """,
franchise_draft AS (
  SELECT year, TeamID, position, sum(draft_pct_lg) AS draft_pct_lg, sum(draft_pct_team) AS draft_pct_team
  FROM shares WHERE position IS NOT NULL AND TeamID IS NOT NULL GROUP BY ALL)
SELECT year, TeamID, position, coalesce(d.draft_pct_lg, 0.0) AS draft_pct_lg, coalesce(d.draft_pct_team, 0.0) AS draft_pct_team,
       c.cap_pct_team, c.cap_pct_lg
FROM franchise_draft d FULL OUTER JOIN franchise_cap c USING (year, TeamID, position)"""

CAP_SPENDING_SHIFTS_SQL = _with(*FRANCHISE_CAP_CTES) + """,
series AS (
  SELECT s.TeamID, s.position, y.year, coalesce(c.cap_pct_team, 0.0) AS x
  FROM (SELECT DISTINCT TeamID, position FROM franchise_cap) s JOIN (SELECT DISTINCT TeamID, year FROM franchise_cap) y USING (TeamID)
  LEFT JOIN franchise_cap c USING (TeamID, position, year)),
whole AS (SELECT TeamID, position, count(*) AS years, avg(x) AS mean, sum((x - m) ** 2) AS total, max(x) - min(x) > 1e-12 AS moves
          FROM (SELECT *, avg(x) OVER (PARTITION BY TeamID, position) AS m FROM series) GROUP BY TeamID, position),
splits AS (
  SELECT s.TeamID, s.position, s.year AS shift_year, avg(o.x) FILTER (WHERE o.year < s.year) AS mean_before,
         avg(o.x) FILTER (WHERE o.year >= s.year) AS mean_after,
         sum(o.x ** 2) - count(*) FILTER (WHERE o.year < s.year) * mean_before ** 2
                       - count(*) FILTER (WHERE o.year >= s.year) * mean_after ** 2 AS error
  FROM series s JOIN series o USING (TeamID, position) GROUP BY s.TeamID, s.position, s.year HAVING mean_before IS NOT NULL),
best AS (
  SELECT s.* FROM splits s JOIN whole w USING (TeamID, position)
  WHERE s.error <= (SELECT min(o.error) FROM splits o WHERE o.TeamID = s.TeamID AND o.position = s.position) + 1e-9 * w.total
  QUALIFY row_number() OVER (PARTITION BY s.TeamID, s.position ORDER BY s.shift_year) = 1)
SELECT w.TeamID, w.position, w.years, b.shift_year, b.mean_before, b.mean_after, 1 - b.error / w.total AS explained
FROM whole w LEFT JOIN best b ON w.TeamID = b.TeamID AND w.position = b.position AND w.years >= 3 AND w.moves"""

CAP_CONCENTRATION_VS_WINS_SQL = _with(*CAP_CTES, _outcomes_cte(), RESULT_COUNTS_CTE, f"win_table AS ({WIN_TABLE_SELECT})") + """,
players AS (SELECT year, team, otc_id, sum(cap_pct_team) AS share FROM allocation
            WHERE team IS NOT NULL AND otc_id <> 0 AND cap_pct_team IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, team ORDER BY share) AS r, count(*) OVER (PARTITION BY year, team) AS n FROM players),
uneven AS (SELECT year, team, count(*) AS players,
                  CASE WHEN sum(share) <> 0 THEN sum((2 * r - n - 1) * share) / (count(*) * sum(share)) END AS gini
           FROM ranked GROUP BY year, team)
SELECT u.year, u.team, u.players, u.gini, w.win_pct FROM uneven u JOIN win_table w ON u.year = w.year AND u.team = w.Team"""

SMOOTHED_PICK_VALUES_SQL = _with(TABLE_CELLS_CTE, CHARTS_ALL_CTE) + """,
whole AS (SELECT page_id FROM charts_all GROUP BY page_id
          HAVING count(*) = 256 AND count(DISTINCT pick) = 256 AND min(pick) = 1 AND max(pick) = 256),
means AS (SELECT pick, count(*) AS pages, avg(fs_val) AS avg_val FROM charts_all WHERE page_id IN (SELECT page_id FROM whole) GROUP BY pick),
-- The smoothed value of a pick is the highest mean up to any end, at its lowest over all starts.
spans AS (SELECT a.pick AS first, b.pick AS last, avg(m.avg_val) AS mean FROM means a JOIN means b ON a.pick <= b.pick
          JOIN means m ON m.pick BETWEEN a.pick AND b.pick GROUP BY a.pick, b.pick)
SELECT m.*, (SELECT min(highest) FROM (SELECT s.first, max(s.mean) AS highest FROM spans s
                                       WHERE s.first <= m.pick AND s.last >= m.pick GROUP BY s.first)) AS smooth_val FROM means m"""

# Rows of each output the whole load job writes.
ALLOCATION_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output, CAST((SELECT count(*) FROM ({sql}) AS t) AS BIGINT) AS rows"
    for name, sql in (
        ("capital_by_position_year", CAPITAL_BY_POSITION_YEAR_SQL),
        ("capital_by_position_team_year", CAPITAL_BY_POSITION_TEAM_YEAR_SQL),
        ("contracts_missing_history", CONTRACTS_MISSING_HISTORY_SQL),
        ("win_pct_season", WIN_PCT_SEASON_SQL),
    ))

# Every reference statement, by the name of the result it states.
REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in list(globals().items())
    if name.endswith("_SQL") and isinstance(value, str)
}
