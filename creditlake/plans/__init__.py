"""The jobs: functions from the loan book's DataFrames to result DataFrames."""
