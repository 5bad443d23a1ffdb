"""Cohort analytics on Spark: immune gene expression against clinical outcome.

The package turns four cohort tables (long gene expression, clinical phenotype,
survival, gene lookup) into per-sample marker and signature matrices, ranks and
standardises them across the cohort, assigns immune states and response groups,
and summarises survival and mortality by stage and state.  Every step is a
DataFrame transformation, so Catalyst plans it and the work is spread over the
cluster.

Layout:

* ``sources``   - typed loaders, the :class:`Cohort` bundle, stores and sinks.
* ``functions`` - column expressions: stage mapping, bands, labels, scores.
* ``operators`` - reusable DataFrame operators: gene annotation, pivots,
  distributed NTILE, moments, survival statistics, models.
* ``plans``     - the end-to-end analyses and reports built from the operators.
* ``streaming`` - Structured Streaming versions of ingestion and matrices.
"""

from cohortlens.sources.cohort import Cohort

__all__ = ["Cohort"]
