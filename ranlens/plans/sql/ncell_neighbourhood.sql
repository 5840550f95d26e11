-- Neighbours with the matching sites of the surrounding five-by-five block.
-- uses: neighbour_signals, site_positions
SELECT DISTINCT n.* EXCLUDE (xIndex, yIndex, earfcn, pci), s.ecgi
FROM neighbour_signals n
LEFT JOIN site_positions s
  ON (s.earfcn = n.earfcn AND s.pci = n.pci)
 AND greatest(abs(s.xIndex - n.xIndex), abs(s.yIndex - n.yIndex)) <= 2
