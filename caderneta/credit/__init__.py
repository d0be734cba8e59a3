"""Credit risk from the payment ledger: payment states, migration, recovery, features and training data."""
