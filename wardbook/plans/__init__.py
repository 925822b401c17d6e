"""Report orchestration: run reports from a catalog or SQL files, as a queue or bundle, or as exports."""
