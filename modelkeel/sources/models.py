"""Scaler and model persistence: the served primary and canary models, and versioned exports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.serving import ROUTES
from modelkeel.operators.scaling import Scaler
from modelkeel.operators.scoring import Model
from modelkeel.sources.folders import Location

MODEL_FILE = "model.json"
SCALER_FILE = "scaler.json"
FEATURE_ORDER_FILE = "feature_order.json"
RUN_FILE = "run.json"


def load_served_models(
    served_df: DataFrame, routes: Sequence[str] = ROUTES
) -> dict[str, Model]:
    """Load the model served on each of ``routes`` from a table with one row per route."""
    records = {
        row.route: row.asDict(recursive=True)
        for row in served_df.filter(F.col("route").isin(*routes)).collect()
    }
    missing_routes = [
        route
        for route in routes
        if route not in records or None in records[route].values()
    ]
    if missing_routes:
        raise InputError(
            f"No complete model is served on: {', '.join(missing_routes)}."
        )
    if len({tuple(records[route]["feature_order"]) for route in routes}) > 1:
        raise InputError("The served models take their features in different orders.")
    return {route: Model.from_record(records[route]) for route in routes}


def load_primary_model(served_df: DataFrame) -> Model:
    """Load the production model."""
    return load_served_models(served_df, ["primary"])["primary"]


def save_scaler(scaler: Scaler, folder: Location) -> None:
    """Save the scaler, plus a separate feature order file for clients that build requests."""
    (folder / SCALER_FILE).write_json(asdict(scaler))
    (folder / FEATURE_ORDER_FILE).write_json({"feature_order": scaler.feature_order})


def load_scaler(folder: Location) -> Scaler:
    """Load a scaler written by ``save_scaler``."""
    return Scaler.from_record(_read_required_json(folder / SCALER_FILE))


def save_model(model: Model, folder: Location) -> None:
    """Save the model in the ``served_models`` row format, along with its scaler and feature order."""
    (folder / MODEL_FILE).write_json(model.to_record())
    save_scaler(model.scaler, folder)


def load_model(folder: Location) -> Model:
    """Load a model written by ``save_model``."""
    return Model.from_record(_read_required_json(folder / MODEL_FILE))


def _read_required_json(file: Location) -> dict:
    if not file.exists():
        raise InputError(f"{file} does not exist.")
    return file.read_json()


class ModelExportStore:
    """Exported versions of one model, each stored in a numbered directory with its run metadata."""

    def __init__(self, location: Location) -> None:
        self.location = location

    def versions(self) -> list[int]:
        """List the version numbers, newest first, ignoring non-numeric directory names."""
        return sorted(self._folders(), reverse=True)

    def next_version(self) -> int:
        """Return the version number for the next export; gaps in the numbering are never filled."""
        return max(self.versions(), default=0) + 1

    def folder(self, version: int) -> Location:
        """Return the directory for ``version``, which may not exist yet."""
        return self.location / self._folders().get(version, version)

    def find_run(self, run_id: str) -> dict | None:
        """Return the metadata for ``run_id``, or None if the run has not exported a version."""
        for _, name in sorted(self._folders().items(), reverse=True):
            run_file = self.location / name / RUN_FILE
            if (
                run_file.exists()
                and (metadata := run_file.read_json())["run_id"] == run_id
            ):
                return metadata
        return None

    def _folders(self) -> dict[int, str]:
        return {
            int(name): name
            for name in self.location.names()
            if name.isascii() and name.isdigit()
        }
