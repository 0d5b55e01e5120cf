"""Models that predict the probability of deal wins, account cancellations and project overruns."""
