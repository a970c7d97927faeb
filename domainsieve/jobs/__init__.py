"""The five monthly jobs: discovery, backtest, traffic sizing, grading and the validation report."""
