-- One edge per listed target; NULL lists and elements skipped.
SELECT src, dst FROM (SELECT src, unnest(targets) AS dst FROM link_lines WHERE targets IS NOT NULL) WHERE dst IS NOT NULL
