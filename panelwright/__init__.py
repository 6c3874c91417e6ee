"""panelwright: assemble and audit yearly county panels on Spark.

The library rebuilds two yearly statistical panels and checks one against the
other, entirely as Spark DataFrame jobs:

* the published fiscal-capacity panel, cleaned from table rows extracted from
  yearly report files, with one least-squares model fitted per period;
* county average daily membership (ADM), recomputed from school-system
  enrolment workbooks with key rules and an adjustment ledger, averaged over
  three years and reconciled with the published figure.

Subpackages:

``sources``    read input tables, ZIP archives and ``.xlsx`` workbooks; write sinks.
``functions``  column expressions: number parsing, code padding, printing.
``operators``  DataFrame -> DataFrame building blocks.
``plans``      end-to-end jobs taking ``(spark, tables_dir)``.
``streaming``  incremental maintenance of the panels from delivery streams.
"""

__version__ = "0.1.0"
