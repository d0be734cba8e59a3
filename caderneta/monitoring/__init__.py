"""Production model monitoring: accuracy, drift, fairness and champion/challenger selection."""
