"""The batch jobs that build the layers: files to bronze, bronze to silver, silver to gold, and the export."""
