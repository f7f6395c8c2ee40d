"""Sync changes from operational tables to data lake tables with Spark."""

from tidemark.lake.hudi import HudiTable
from tidemark.lake.replica import Replica
from tidemark.lake.table import LakeTable, MissingTable, SchemaDrift
from tidemark.operators.capture import ChangeWindow
from tidemark.sources.frame import FrameSource
from tidemark.spec import TableSpec
from tidemark.sync.ledger import RunLedger
from tidemark.sync.lock import TableLocked
from tidemark.sync.maintenance import Maintenance
from tidemark.sync.run import MissingWatermark, Outcome, RunReport, Sync
from tidemark.sync.settings import Settings, run_sync

__all__ = [
    "ChangeWindow",
    "FrameSource",
    "HudiTable",
    "LakeTable",
    "Maintenance",
    "MissingTable",
    "MissingWatermark",
    "Outcome",
    "Replica",
    "RunLedger",
    "RunReport",
    "SchemaDrift",
    "Settings",
    "Sync",
    "TableLocked",
    "TableSpec",
    "run_sync",
]
