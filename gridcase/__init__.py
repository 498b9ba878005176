"""gridcase: Spark jobs for power-system planning studies.

Reads a study's case tables and dispatch results, builds a validated case
model, dispatches it by merit order, and reports
unserved energy, curtailment, cost and constraint violations across every
case and weather year.
"""
