"""Plans: the ledger build from landed payloads and the jobs run over a folder of tables."""
