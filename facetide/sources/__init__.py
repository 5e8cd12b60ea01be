"""Sources and sinks: tables, topics, text files and image folders."""
