"""Save and load models in a store."""

from magnetide.models.ensemble import MODEL_SCHEMA, TreeModel
from magnetide.session import create_local_dataframe
from magnetide.sources.store import Store, StoredTable

STORM_MODEL = "storm"


def save_model(model: TreeModel, store: Store, name: str = STORM_MODEL) -> None:
    """Save the model with its settings, threshold and loss curve, overwriting any model of the same name."""
    _table(store, name).replace(
        create_local_dataframe(store.spark, [model.to_record()], MODEL_SCHEMA)
    )


def load_model(store: Store, name: str = STORM_MODEL) -> TreeModel:
    """Load the named model. Raises ``FileNotFoundError`` if it is missing or was only partially written."""
    return TreeModel.from_table(_table(store, name).read().toArrow())


def _table(store: Store, name: str) -> StoredTable:
    return store.table(f"models/{name}", MODEL_SCHEMA)
