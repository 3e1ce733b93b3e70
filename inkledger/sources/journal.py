"""A durable commit log of completed steps, used to resume interrupted jobs."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from inkledger.sources import files

_SUFFIX = ".json"


def validate_file_name(name: str) -> str:
    """Return ``name`` if it is a safe file name; otherwise raise ``ValueError``."""
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class CommitLog:
    """Stores one small, immutable JSON file per completed step, written after the step's output."""

    spark: SparkSession
    folder: str

    def steps(self) -> list[str]:
        """Return the sorted names of the completed steps."""
        names = files.list_names(self.spark, self.folder)
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def has(self, step: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{step}{_SUFFIX}")

    def record(self, step: str, **metadata: object) -> None:
        files.publish_text(
            self.spark,
            self.folder,
            validate_file_name(step) + _SUFFIX,
            json.dumps(metadata),
        )

    def facts(self, step: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.folder}/{step}{_SUFFIX}"))

    def latest_facts(self) -> dict:
        """Return the metadata of the last step in sort order, or an empty dict if the log is empty."""
        steps = self.steps()
        return self.facts(steps[-1]) if steps else {}
