"""Individual listing and report steps, run over full tables to inspect their output."""
