"""Event tables that support type widening for extra fields and withdrawal of source files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lastleg.sources.event_schema import SchemaStore
from lastleg.sources.folders import Location
from lastleg.sources.tables import Table
from lastleg.vocabulary import SOURCE_FILE


class EventTable(Table):
    """An event table. Batch reads cast extra fields to their inferred types; streams pass them through as stored."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        schema_store: SchemaStore,
        withdrawn_files: Table,
    ):
        super().__init__(folder, schema)
        self._schemas = schema_store
        self._withdrawn_files = withdrawn_files

    def read(self, version: int | None = None) -> DataFrame:
        return self._schemas.typed(self.read_as_stored(version))

    def read_as_stored(self, version: int | None = None) -> DataFrame:
        return super().read(version)

    def read_stream(
        self, checkpoint: Location, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the table, excluding rows from source files withdrawn before the stream starts."""
        events = super().read_stream(checkpoint, batch_bytes)
        if not self._withdrawn_files.head().stored_rows:
            return events
        return events.join(
            self._withdrawn_files.read(), SOURCE_FILE, "left_anti"
        ).select(*events.columns)
