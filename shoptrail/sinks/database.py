"""JDBC database access and a database-backed serving store.

Executors load rows into a staging table in parallel. Set-based SQL then moves them to the target
in one transaction, so readers never see a partial batch. Errors propagate to the caller.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from shoptrail.functions import times
from shoptrail.sinks.serving import (
    UNDATED_PARTITION,
    Edit,
    EditKind,
    ServingTable,
    Store,
)
from shoptrail.workspace import caching, empty_table, is_local_mode

log = logging.getLogger(__name__)

URL_SETTING = "spark.shoptrail.jdbc.url"

_KEY_TEXT_TYPE = "VARCHAR(255)"
_STAGING_ATTEMPTS = 3

SqlExecutor = Callable[..., None]


class Database:
    """JDBC client. The caller supplies the URL, and the user and password in ``properties``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 10,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    @classmethod
    def for_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.shoptrail.jdbc.url``.

        If it is unset, a local session falls back to a new in-memory Derby database, which is
        visible only to this process.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:shoptrail{uuid.uuid4().hex};create=true")

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table, over parallel connections if an integer ``partition_column`` is given."""
        predicates = None
        if partition_column:
            column = self.quote(partition_column)
            num_partitions = self._max_connections
            predicates = [
                f"COALESCE(ABS(MOD({column}, {num_partitions})), 0) = {n}"
                for n in range(num_partitions)
            ]
        return self.spark.read.jdbc(
            self._url,
            _validate_identifier(table),
            predicates=predicates,
            properties=self._properties,
        )

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            result = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            with closing(result):
                return result.next()

    def ensure_table(
        self, table: str, template_df: DataFrame, key: Sequence[str]
    ) -> None:
        """Create the table, if missing, with ``template_df``'s schema and an index on ``key``."""
        if not self.has_table(table):
            self._load(table, template_df.limit(0), key)

    @contextmanager
    def staged(self, df: DataFrame, key: Sequence[str]) -> Iterator[str]:
        """Load ``df`` into a temporary staging table and yield the table's name.

        If an executor is lost just after a task commits, the task is retried and inserts duplicate
        rows. A row count check detects this, and the load is then retried with a new table.
        """
        with caching() as cache:
            df = cache(df)
            expected_count = df.count()
            for _ in range(_STAGING_ATTEMPTS):
                table = f"staging_{uuid.uuid4().hex[:16]}"
                try:
                    self._load(table, df, key)
                    if self._row_count(table) == expected_count:
                        yield table
                        return
                    log.warning("a repeated task duplicated rows in %s", table)
                finally:
                    if self.has_table(table):
                        with self.transaction() as execute:
                            execute(f"DROP TABLE {table}")
        raise RuntimeError(f"rows were duplicated in each of {_STAGING_ATTEMPTS} loads")

    @contextmanager
    def transaction(self) -> Iterator[SqlExecutor]:
        """Yield ``execute(sql, *params)``. Commit on success and roll back on error."""
        with self._connect() as connection:

            def execute(sql: str, *params: object) -> None:
                with closing(connection.prepareStatement(sql)) as statement:
                    for position, value in enumerate(params, start=1):
                        statement.setObject(position, value)
                    statement.executeUpdate()

            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quote(self, *columns: str) -> str:
        """Quote column names for this database and join them with commas."""
        return ", ".join(
            f"{self._quote_mark}{_validate_identifier(c)}{self._quote_mark}"
            for c in columns
        )

    def copy_sql(self, staging_table: str, table: str, columns: Sequence[str]) -> str:
        names = self.quote(*columns)
        return f"INSERT INTO {_validate_identifier(table)} ({names}) SELECT {names} FROM {staging_table}"

    def _load(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        writer = df.write.option("numPartitions", self._max_connections)
        # The default JDBC string types cannot be indexed or, in some databases, even compared.
        string_keys = [
            name for name, dtype in df.dtypes if name in key and dtype == "string"
        ]
        if string_keys:
            column_types = ", ".join(f"{name} {_KEY_TEXT_TYPE}" for name in string_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self._url, _validate_identifier(table), properties=self._properties)
        with self.transaction() as execute:
            execute(f"CREATE INDEX {table}_key ON {table} ({self.quote(*key)})")

    def _row_count(self, table: str) -> int:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    @cached_property
    def _quote_mark(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _connect(self) -> closing:
        # Spark's own connection factory also finds JDBC jars that were added with --jars.
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        properties = jvm.PythonUtils.toScalaMap(self._properties)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self._url, "unused", properties
        )
        factory = sql.jdbc.JdbcDialects.get(self._url).createConnectionFactory(options)
        return closing(factory.apply(-1))


class DatabaseStore(Store):
    """Serving store backed by a JDBC database.

    String keys are stored in full alongside a ``<name>_digest`` hash used for indexing and joins.
    They can therefore be any length, and are compared exactly regardless of database collation.
    """

    _LEDGER = ServingTable(
        "applied_batch", "source string, batch_no bigint", ("source",)
    )

    def __init__(self, database: Database):
        self._database = database

    def read(
        self, table: ServingTable, days: Collection[str] | None = None
    ) -> DataFrame:
        if (days is not None and not days) or not self._database.has_table(table.name):
            return empty_table(self._database.spark, table.schema)
        dtypes = {field.name: field.dataType.typeName() for field in table.struct}
        partition_column = next(
            (name for name in table.key if dtypes[name] == "long"), None
        )
        df = self._database.read(table.name, partition_column).select(table.columns)
        if days is None:
            return df
        if UNDATED_PARTITION not in days:
            # A lower bound on the raw column is pushed down to the database; the day filter is not.
            start = lit(min(days))
            is_timestamp = dtypes[table.dated_by] == "timestamp"
            df = df.filter(
                col(table.dated_by)
                >= (times.parse_timestamp(start) if is_timestamp else start)
            )
        return df.filter(table.day().isin(*days))

    def days(self, table: ServingTable) -> set[str]:
        return table.days_of(self.read(table))

    def applied(self) -> dict[str, int]:
        return dict(self.read(self._LEDGER).collect())

    def _commit(self, source: str, batch_no: int, edits: Sequence[Edit]) -> None:
        database, ledger = self._database, self._LEDGER
        database.ensure_table(
            ledger.name, empty_table(database.spark, ledger.schema), ledger.key
        )
        for table in (edit.table for edit in edits):
            empty_df = empty_table(database.spark, table.schema)
            database.ensure_table(
                table.name, *_with_key_digests(empty_df, table, table.key)
            )
        with ExitStack() as stack:
            statements_per_edit = [
                stack.enter_context(self._staged_statements(edit)) for edit in edits
            ]
            with database.transaction() as execute:
                for sql in (
                    sql for statements in statements_per_edit for sql in statements
                ):
                    execute(sql)
                execute(
                    f"DELETE FROM {ledger.name} WHERE {database.quote('source')} = ?",
                    source,
                )
                execute(f"INSERT INTO {ledger.name} VALUES (?, ?)", source, batch_no)

    @contextmanager
    def _staged_statements(self, edit: Edit) -> Iterator[list[str]]:
        """Stage the edit's rows and yield the SQL statements that apply them."""
        database = self._database
        table = edit.table
        target = edit.table.name
        df, key = _with_key_digests(edit.rows, table, table.key)

        def build_match_clause(inner: str, outer: str, columns: Sequence[str]) -> str:
            conditions = (
                f"{inner}.{name} = {outer}.{name}"
                for name in map(database.quote, columns)
            )
            return f"FROM {inner} WHERE {' AND '.join(conditions)}"

        with database.staged(df, key) as staging_table:
            insert_sql = database.copy_sql(staging_table, target, df.columns)
            if edit.kind is EditKind.APPEND:
                yield [insert_sql]
            elif edit.kind is EditKind.REPLACE_ALL:
                yield [f"DELETE FROM {target}", insert_sql]
            elif edit.kind is EditKind.SWAP:
                delete_keys = edit.leaving.select(*edit.match).distinct()
                delete_keys, join_key = _with_key_digests(
                    delete_keys, table, edit.match
                )
                with database.staged(delete_keys, join_key) as deletes_table:
                    delete_condition = f"EXISTS (SELECT 1 {build_match_clause(deletes_table, target, join_key)})"
                    yield [f"DELETE FROM {target} WHERE {delete_condition}", insert_sql]
            else:
                match_clause = build_match_clause(staging_table, target, key)
                count_columns = (
                    database.quote(name)
                    for name in table.columns
                    if name not in table.key
                )
                set_clause = ", ".join(
                    f"{c} = {c} + (SELECT {staging_table}.{c} {match_clause})"
                    for c in count_columns
                )
                yield [
                    f"UPDATE {target} SET {set_clause} WHERE EXISTS (SELECT 1 {match_clause})",
                    f"{insert_sql} WHERE NOT EXISTS (SELECT 1 {build_match_clause(target, staging_table, key)})",
                ]


def _with_key_digests(
    df: DataFrame, table: ServingTable, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with digests of its non-date string keys, and the key that uses them."""
    string_keys = [name for name, dtype in df.select(*key).dtypes if dtype == "string"]
    digest_columns = {
        name: f"{name}_digest" for name in string_keys if name != table.dated_by
    }
    hashed_df = df.withColumns(
        {digest: sha2(name, 256) for name, digest in digest_columns.items()}
    )
    return hashed_df, [digest_columns.get(name, name) for name in key]


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
