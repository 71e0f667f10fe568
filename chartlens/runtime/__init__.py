"""The session, the file system and scratch tables: what every other package runs on."""
