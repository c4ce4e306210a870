"""Domain logic for each subject area: enterprises, research, colours, rates, pages and offers."""
