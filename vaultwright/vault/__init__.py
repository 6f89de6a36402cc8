"""The raw Data Vault: hubs, links and satellites loaded from staged records, and their audits."""
