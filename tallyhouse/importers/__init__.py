"""One importer per evaluation tool. Each loads the tool's results and all the parent rows they reference."""
