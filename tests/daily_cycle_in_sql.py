"""Reference implementation of the daily cycle: run each job's SQL sequentially, updating tables in place."""

from datetime import date

import duckdb

from chartlens.definitions import build_sql_query
from chartlens.schemas import CHART_TABLES, TABLES
from tests.support import connect_duckdb

_COLLECTIONS = {
    "artist_daily": ("collect_artist_snapshots", "artist_name"),
    "video_daily": ("collect_video_selections", "artist_name, selection, list_rank"),
    "stock_daily": ("collect_share_prices", "agency"),
    "apple_chart": (
        "collect_country_charts",
        "chart_id, country NULLS FIRST, chart_rank",
    ),
    "line_chart": ("collected_streaming_rows", "chart_id, list_position"),
    "weekly_chart": ("collect_weekly_charts", "chart_id, list_position"),
}


class SqlDailyCycle:
    """Runs the daily cycle on DuckDB copies of a data directory's tables and accumulates the rankings."""

    def __init__(self, data_dir: str) -> None:
        self.db: duckdb.DuckDBPyConnection = connect_duckdb(data_dir, "TABLE")
        self.db.sql("ALTER TABLE landed_files RENAME TO all_landed_files")
        self.members: list[str] = []
        self.entries: list[tuple] = []

    def run(self) -> list[tuple]:
        """Process each run date in order and return all ranking entries."""
        run_dates = self.db.sql(
            "SELECT DISTINCT run_date FROM all_landed_files WHERE feed = 'country_chart' ORDER BY 1"
        )
        for (run_date,) in run_dates.fetchall():
            self.db.sql(
                f"CREATE OR REPLACE VIEW landed_files AS FROM all_landed_files WHERE run_date = '{run_date}'"
            )
            for table in _COLLECTIONS:
                self._collect(table)
            self._replace("artist_crosswalk", "merge_artist_crosswalk")
            self._replace("track_crosswalk", "merge_track_crosswalk")
            self._collect("line_chart")
            self._collect("weekly_chart")
            self._replace("tracks", "merge_track_master")
            self._update("artists", "enrich_artist_images", "row_id", "image_url")
            self._update("tracks", "enrich_track_artwork", "track_id", "artwork_url")
            self._rank(run_date)
        return self.entries

    def table(self, name: str) -> list[tuple]:
        """Return the current rows of a table."""
        return self.db.sql(
            f"SELECT {', '.join(TABLES[name].types)} FROM {name}"
        ).fetchall()

    def _replace(self, table: str, query_name: str) -> None:
        self.db.sql(f"CREATE OR REPLACE TABLE {table} AS {build_sql_query(query_name)}")

    def _update(self, table: str, query_name: str, join_key: str, column: str) -> None:
        self._replace("fresh", query_name)
        self.db.sql(
            f"UPDATE {table} SET {column} = fresh.{column} FROM fresh WHERE fresh.{join_key} = {table}.{join_key}"
        )

    def _collect(self, table: str) -> None:
        query_name, order_by = _COLLECTIONS[table]
        self._replace("fresh", query_name)
        if table in CHART_TABLES:
            match_condition = "fresh.snapshot_date = old.snapshot_date AND fresh.chart_id = old.chart_id"
            self.db.sql(
                f"DELETE FROM {table} old WHERE EXISTS (FROM fresh WHERE {match_condition})"
            )
        row_id_expr = f"(SELECT coalesce(max(row_id), 0) FROM {table}) + row_number() OVER (ORDER BY snapshot_date, {order_by})"
        self.db.sql(f"""
            INSERT INTO {table} BY NAME
            SELECT {row_id_expr} AS row_id, COLUMNS(lambda name: name IN {list(TABLES[table].types)}) FROM fresh
        """)

    def _today(self, query_name: str, columns: str, run_date: date) -> list[tuple]:
        return self.db.sql(
            f"SELECT {columns} FROM ({build_sql_query(query_name)}) WHERE as_of = '{run_date}' ORDER BY 1"
        ).fetchall()

    def _rank(self, run_date: date) -> None:
        for name in ("top", "hot"):
            songs = self._today(f"{name}_songs", "song_rank, track_id, score", run_date)
            self.entries += [(run_date, name, *song) for song in songs]
        pool = self._today(
            "pool_composite_scores", "pool_rank, artist_name, score", run_date
        )
        retained = [row for row in pool if row[1] in self.members and row[0] <= 17]
        selected = sorted(
            (retained + [row for row in pool if row not in retained])[:15]
        )
        self.members = [name for _, name, _ in selected]
        self.entries += [
            (run_date, "index", rank, name, score)
            for rank, (_, name, score) in enumerate(selected, start=1)
        ]
