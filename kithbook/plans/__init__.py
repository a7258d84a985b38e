"""End-to-end jobs from input folder to output folder: writes in dependency order, then reports."""
