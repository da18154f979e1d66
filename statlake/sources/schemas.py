"""Explicit schemas for the data lake's tables.

Explicit schemas avoid reading file footers for schema inference, keep zero-padded ids as strings,
and allow a table that doesn't exist yet to be read as an empty DataFrame.
"""

# Catalog tables. Both are manually maintained configuration and don't grow with the data. They
# are the only tables that jobs collect or broadcast without a size check.
LEAGUES_SCHEMA = """
    league_name string, league_id string, full_name string, season_format string, start_year int"""
ENDPOINTS_SCHEMA = """
    endpoint_name string, catalog_pos int, priority string, latest_version boolean,
    required_params array<string>, policy string, master string, shard_count int,
    combination_type string, dependencies array<string>,
    param_sources array<struct<param_name:string,param_source:string>>,
    expected_data array<struct<dataset_name:string,headers:array<string>>>"""

# Master tables list the entities to collect data for. Ids are scoped to a league.
MASTER_TEAMS_SCHEMA = """
    team_id bigint, league_name string, full_name string, abbreviation string, city string,
    year_founded int, last_updated timestamp_ntz, collection_run_id string, data_source string,
    created_at timestamp_ntz, updated_at timestamp_ntz"""
MASTER_GAMES_SCHEMA = """
    game_id string, league_name string, season string, season_id string, season_type string,
    game_date date, home_team_id bigint, away_team_id bigint, matchup string, home_points bigint,
    away_points bigint, collection_run_id string, data_source string, created_at timestamp_ntz,
    updated_at timestamp_ntz"""
MASTER_PLAYERS_SCHEMA = """
    player_id bigint, league_name string, season string, player_name string, team_id bigint,
    court_position string, height string, weight string, birth_date string, college string,
    country string, draft_year string, from_year int, to_year int, last_updated timestamp_ntz,
    collection_run_id string, data_source string, created_at timestamp_ntz,
    updated_at timestamp_ntz"""

# Collected data. The first two tables are unions of one logical table per league, endpoint and
# dataset. A request counts as collected once its keys are present in the primary dataset, 'a'.
GAME_STATS_SCHEMA = """
    game_id string, league_name string, endpoint_name string, dataset string, team_id bigint,
    player_id bigint, action_number int, time_played string, points bigint, rebounds bigint,
    assists bigint, turnovers bigint, rating double, remark string,
    data_collected_date timestamp_ntz"""
KEYED_STATS_SCHEMA = """
    endpoint_name string, dataset string, league_name string, player_id bigint, team_id bigint,
    season string, season_type string, group_value string, games_played bigint,
    minutes_played double, points bigint, data_collected_date timestamp_ntz"""
PLAYER_GAME_LOGS_SCHEMA = """
    player_id bigint, team_id bigint, season string, league_name string, game_id string,
    game_date date, minutes_played double, points bigint, rebounds bigint, assists bigint,
    data_collected_date timestamp_ntz"""

# One row per API call. Rows with the same response_id are duplicates. Responses are ordered by
# fetched_at, with response_id as the tiebreaker.
API_RESPONSES_SCHEMA = """
    response_id bigint, request_id bigint, attempt int, endpoint_name string, league_name string,
    params string, worker_ip string, collection_run_id string, fetched_at timestamp_ntz,
    landed_at timestamp_ntz, elapsed_ms bigint, error_message string, body string"""
QUARANTINED_RESPONSES_SCHEMA = """
    response_id bigint, league_name string, endpoint_name string, params string,
    fetched_at timestamp_ntz, body string, source_file string"""

# Operational tables for the worker fleet: failed API calls, the job queue and worker logs.
FAILED_API_CALLS_SCHEMA = """
    id bigint, endpoint_prefix string, id_column string, id_value string, error_message string,
    failed_at timestamp_ntz"""
JOB_QUEUE_SCHEMA = """
    id bigint, endpoint_name string, status string, worker_ip string, extra_args string,
    started_at timestamp_ntz, completed_at timestamp_ntz, error_message string,
    created_at timestamp_ntz"""
WORKER_LOGS_SCHEMA = (
    "worker_ip string, log_name string, line_no bigint, log_line string"
)

TABLE_SCHEMAS = {
    "leagues": LEAGUES_SCHEMA,
    "endpoints": ENDPOINTS_SCHEMA,
    "master_teams": MASTER_TEAMS_SCHEMA,
    "master_games": MASTER_GAMES_SCHEMA,
    "master_players": MASTER_PLAYERS_SCHEMA,
    "game_stats": GAME_STATS_SCHEMA,
    "keyed_stats": KEYED_STATS_SCHEMA,
    "player_game_logs": PLAYER_GAME_LOGS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "quarantined_responses": QUARANTINED_RESPONSES_SCHEMA,
    "failed_api_calls": FAILED_API_CALLS_SCHEMA,
    "job_queue": JOB_QUEUE_SCHEMA,
    "worker_logs": WORKER_LOGS_SCHEMA,
}
