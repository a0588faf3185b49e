"""DataFrame-in, DataFrame-out operators that the jobs in ``carepulse.plans`` compose."""
