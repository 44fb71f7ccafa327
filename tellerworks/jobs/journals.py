"""Audit journals that track every row appended to a stored ledger. They are valid only for that ledger."""

from tellerworks.errors import LedgerInUseError
from tellerworks.jobs.ledger import has_issued_ids
from tellerworks.schema import LEDGER_TABLES
from tellerworks.sources.store import Store

LOAD_OUTCOMES = "load_outcomes"
LOAD_QUARANTINE = "load_quarantine"
POSTED_TRADES = "posted_trades"
SKIPPED_TRADES = "skipped_trades"

JOURNALS = (LOAD_OUTCOMES, LOAD_QUARANTINE, POSTED_TRADES, SKIPPED_TRADES)


def prepare_ledger_overwrite(store: Store, rebuild: bool) -> None:
    """Check that the ledger can be overwritten and drop its journals. Call this in the commit that overwrites it.

    Raises `LedgerInUseError` if rows have been appended, unless `rebuild` is set. Dropping the journals allows the
    records and trades to be reloaded.
    """
    is_in_use = any(name in store for name in JOURNALS) or any(
        has_issued_ids(store, t) for t in LEDGER_TABLES
    )
    if is_in_use and not rebuild:
        raise LedgerInUseError(
            f"Rows were added to the ledger at {store.root}, and writing it anew would lose them."
            " Rescore it as it stands, or ask for a rebuild."
        )
    for name in JOURNALS:
        store.drop(name)
