"""The raw, silver and gold layers of a lake under one root folder."""

from pyspark.sql.types import StructType

from farelake.schemas import TRIP_SCHEMA
from farelake.sources.folders import Folder
from farelake.sources.layers import Layer, ParquetLayer
from farelake.sources.raw import FlatRawLayer, RawLayer, open_raw_archive


class Lake:
    """The ``raw``, ``silver`` and ``gold`` layers, plus ``raw_flat`` for file ingestion and the raw ``archive``."""

    def __init__(self, root: Folder, schema: StructType = TRIP_SCHEMA) -> None:
        self.root = root
        self.raw = RawLayer(root / "raw")
        self.flat = FlatRawLayer(root / "raw_flat")
        self.archive = open_raw_archive(root / "archive")
        self.silver = ParquetLayer(root / "silver", schema)
        self.gold = ParquetLayer(root / "gold", schema)

    def raw_layers(self) -> list[Layer]:
        """Return the payload layers in use. Each silver partition combines records from all of them."""
        return [
            self.raw,
            *(layer for layer in (self.flat, self.archive) if layer.folder.exists()),
        ]
