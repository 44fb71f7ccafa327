"""Machine learning models trained on the ledger to complement the rule-based logic."""
