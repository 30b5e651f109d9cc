"""Production records of several sites turned into reporting tables with Spark."""
