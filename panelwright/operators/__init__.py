"""DataFrame -> DataFrame building blocks of the panels and their audits."""
